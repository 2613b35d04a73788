"""Small-file I/O and directory listings on any file system that Spark is configured for."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop file system. Intended for manifests; use DataFrames to read and write data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def file_sizes(self) -> dict[str, int]:
        """List this directory recursively and return each file's size in bytes, keyed by path."""
        file_system, path = self.resolve()
        sizes, pending_dirs = {}, [path]
        while pending_dirs:
            for status in file_system.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    sizes[status.getPath().toString()] = status.getLen()
        return sizes

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, for use outside the JVM."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def make_folder(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self.resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        file_system, path = self.resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise FileExistsError(self.path)

    def resolve(self) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
