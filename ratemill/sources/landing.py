"""Readers and declared schemas for the tables that a collector writes to the landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "source_spec": """source string, shape string, date_format string, decimal_style string, pad_days int,
        fill string, request_format string, url_template string""",
    "run_request": "run_id bigint, source string, as_of timestamp_ntz, run_kind string",
    "raw_payload": """payload_id bigint, source string, currency string, payload_date date, page_no int,
        status int, charset string, fetched_at timestamp_ntz, body binary""",
    "sheet_grid": "source string, fetched_at timestamp_ntz, row_no int, cells array<string>",
    "sheet_file": "file_id bigint, source string, status int, fetched_at timestamp_ntz, body binary",
    "quote_archive": """quote_id bigint, source string, rate_date date, currency string, rate_text string,
        fetched_at timestamp_ntz""",
    "rate_lookup": """lookup_id bigint, source string, currency string, value_date date, amount double,
        asked_at timestamp_ntz""",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column of a landing table is missing or has the wrong type."""


@dataclass(frozen=True)
class LandingZone:
    """A folder with one Parquet file or dataset `<table>.parquet` for each table in `SCHEMAS`."""

    spark: SparkSession
    folder: str

    @property
    def specs(self) -> DataFrame:
        """One row per source, with its payload shape and its date and number formats."""
        return self.read("source_spec")

    @property
    def runs(self) -> DataFrame:
        """One row per triggered run of a source."""
        return self.read("run_request")

    @property
    def payloads(self) -> DataFrame:
        """One row per fetch attempt, with the response body. May contain duplicates."""
        return self.read("raw_payload")

    @property
    def grids(self) -> DataFrame:
        """One row per row of a downloaded spreadsheet. May contain duplicates."""
        return self.read("sheet_grid")

    @property
    def files(self) -> DataFrame:
        """One row per spreadsheet download attempt, with the XLSX file. May contain duplicates."""
        return self.read("sheet_file")

    @property
    def quotes(self) -> DataFrame:
        """One row per archived quote, with its unparsed rate text. May contain duplicates."""
        return self.read("quote_archive")

    @property
    def lookups(self) -> DataFrame:
        """One row per rate lookup against the archive."""
        return self.read("rate_lookup")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def check(self, *tables: str) -> None:
        """Validate the tables against their declared schemas, raising `SchemaMismatchError` with all mismatches."""
        mismatches = []
        for table in tables:
            actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
            for field in StructType.fromDDL(SCHEMAS[table]):
                expected_type = field.dataType.simpleString()
                if actual_types.get(field.name) != expected_type:
                    mismatches.append(
                        f"{table}.{field.name} is {actual_types.get(field.name, 'missing')}, not {expected_type}"
                    )
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a stream of Parquet files arriving in `folder`."""
    # By default Spark would ignore a file that is a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
