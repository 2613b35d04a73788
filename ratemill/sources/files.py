"""Helpers for reading and writing whole files in Spark tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode

from ratemill.operators.skew import skew_aware_join

# A download folder holds arbitrarily named files in `FILES_DIR` and a Parquet manifest of them in `MANIFEST_NAME`.
FILES_DIR = "files"
MANIFEST_NAME = "listing"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning the `file_name` and `content` of each non-empty file."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    name = url_decode(
        replace(substring_index("_metadata.file_path", "/", -1), lit("+"), lit("%2B"))
    )
    return files.select(name.alias("file_name"), "content")


def read_downloads(spark: SparkSession, folder: str, metadata_schema: str) -> DataFrame:
    """Read downloaded files and join them on `file_name` to the manifest columns in `metadata_schema`.

    Files missing from the manifest have null metadata. Entries whose file is empty or missing have null `content`.
    """
    files = read_files(spark, f"{folder}/{FILES_DIR}")
    manifest = (
        spark.read.schema(f"file_name string, {metadata_schema}")
        .parquet(f"{folder}/{MANIFEST_NAME}")
        .distinct()
    )
    without_content = manifest.join(files.select("file_name"), "file_name", "left_anti")
    with_content = skew_aware_join(
        files, manifest, ["file_name"], ["file_name"], "left"
    )
    return with_content.unionByName(without_content, allowMissingColumns=True)


@contextmanager
def replacing(folder_uri: str, file_name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so the calling task can safely fail or run twice."""
    file_system, folder = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = file_system.open_output_stream(temp_path, buffer_size=1 << 16)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{folder}/{file_name}")
