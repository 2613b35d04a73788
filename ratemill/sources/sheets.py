"""Read and write report sheets as UTF-8 CSV files, partitioned by month and source bucket like the stored tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratemill import settings
from ratemill.folders import Location
from ratemill.sources.store import BUCKET, source_bucket

SHEET_COLUMNS = {
    "source": "string",
    "sheet_no": "int",
    "line_no": "int",
    "sheet_name": "string",
    "date_text": "string",
    "usd_text": "string",
    "eur_text": "string",
}

_BYTES_PER_LINE = 64
_PARTITION_COLUMNS = {"month_start": "date", BUCKET: "int"}
_BUCKET_COUNT = "_buckets"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheets(lines: DataFrame, folder: Location) -> None:
    """Overwrite the export in `folder`. Each sheet is written in line order and is never split across files."""
    max_month_lines = (
        lines.groupBy("month_start").count().agg(F.max("count")).first()[0] or 0
    )
    n_buckets = 1 + max_month_lines * _BYTES_PER_LINE // settings.BYTES_PER_BUCKET.read(
        lines.sparkSession
    )
    bucketed_df = lines.select(*SHEET_COLUMNS, "month_start", source_bucket(n_buckets))
    sheet_keys = (*_PARTITION_COLUMNS, "source")
    sorted_df = bucketed_df.repartitionByRange(*sheet_keys).sortWithinPartitions(
        *sheet_keys, "line_no"
    )
    writer = sorted_df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.partitionBy(*_PARTITION_COLUMNS).csv(folder.path)
    (folder / _BUCKET_COUNT).create_text(str(n_buckets))


def read_sheets(folder: Location) -> DataFrame:
    """Read the lines of all exported sheets."""
    return _scan(folder).select(*SHEET_COLUMNS)


def read_sheet(folder: Location, source: str, month_start: dt.date) -> DataFrame:
    """Read the lines of one sheet, scanning only the partition that contains it."""
    bucket = source_bucket(int((folder / _BUCKET_COUNT).read_text()), lit(source))
    partition_df = _scan(folder).filter(
        (col("month_start") == month_start) & (col(BUCKET) == bucket)
    )
    return partition_df.filter(col("source") == source).select(*SHEET_COLUMNS)


def _scan(folder: Location) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in (SHEET_COLUMNS | _PARTITION_COLUMNS).items()
    )
    lines = (
        folder.spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(folder.path)
    )
    return lines.fillna({"source": ""})
