"""Ingest folders of downloaded files into tables and reports. A manifest in each folder records each file's origin."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from ratemill.functions import csv
from ratemill.functions.dates import to_date
from ratemill.functions.numbers import to_number
from ratemill.functions.text import decode_body, is_blank, trim_to_null
from ratemill.jobs import job
from ratemill.operators.grids import DOWNLOAD_KEYS, number_grid_rows
from ratemill.operators.layouts import LONG_CSV_FIELDS, WIDE_CSV_FIELDS
from ratemill.operators.reports import REPORT_COLUMNS
from ratemill.operators.skew import skew_aware_join
from ratemill.plans.harvest import Harvest
from ratemill.sources.files import read_downloads
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store, Table
from ratemill.sources.workbooks import read_first_sheets
from ratemill.vocabulary import CSV_SHAPES, LONG_CSV, RATE_COLUMNS, WIDE_CSV
from ratemill.workspace import run_concurrently, stage, temporary_staging

LANDED_GRID = Table("landed_grid", order=("fetched_at", "row_no"), monthly=False)

# Manifest schemas for CSV and workbook folders: the metadata recorded for each `file_name`.
CSV_MANIFEST_SCHEMA = """payload_id bigint, source string, currency string, payload_date date, page_no int, status int,
    charset string, fetched_at timestamp_ntz"""
WORKBOOK_MANIFEST_SCHEMA = "source string, fetched_at timestamp_ntz"

# Schema for each CSV shape, mapping the fields that are read to their positions.
CSV_SCHEMAS = {WIDE_CSV: WIDE_CSV_FIELDS, LONG_CSV: LONG_CSV_FIELDS}


@job
@temporary_staging()
def report_csv_folder(
    spark: SparkSession, input_dir: str, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write monthly reports from the CSV downloads in `folder`, using the source specs in `input_dir`.

    Only the latest successful download per request is used. Its source-months are overwritten in the report and
    findings tables, which are shared with the other jobs and used to generate the workbooks.
    """
    payloads = read_downloads(spark, folder, CSV_MANIFEST_SCHEMA).dropna(
        subset="payload_id"
    )
    harvest = Harvest.of(
        payloads.withColumnRenamed("content", "body"),
        LandingZone(spark, input_dir).specs,
        CSV_SHAPES,
    )
    report = harvest.publish(Store.open(spark, output_dir)).filter(
        col("shape").isin(*CSV_SHAPES)
    )
    return report.select("source", "shape", *REPORT_COLUMNS[1:])


@job
@temporary_staging()
def ingest_csv_folder(
    spark: SparkSession, input_dir: str, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV downloads in `folder` into one typed table, decoding each file with its own charset.

    Source specs are read from `input_dir`. Records with no valid date or too few fields stay in the table with
    nulls, and are also quarantined with their raw fields. Files that match no CSV source are quarantined whole.
    """
    records = stage(
        csv_records(
            read_downloads(spark, folder, CSV_MANIFEST_SCHEMA),
            LandingZone(spark, input_dir).specs,
        )
    )
    typed = records.filter(col("record_no").isNotNull()).drop(
        "file_name", "reason", "fields"
    )
    invalid = records.filter(col("reason").isNotNull()).drop(
        "rate_date", "currency_name", *RATE_COLUMNS
    )
    with Store.open(spark, output_dir).transaction() as txn:
        writes = partial(txn.save, "csv_records", typed), partial(
            txn.save, "csv_quarantine", invalid
        )
        return run_concurrently(spark, *writes)[0]


def csv_records(files: DataFrame, specs: DataFrame) -> DataFrame:
    """Parse CSV files into typed records. Invalid records get a `reason` and keep their raw `fields`."""
    formats = specs.filter(col("shape").isin(*CSV_SCHEMAS)).select(
        "source", "shape", "date_format", "decimal_style"
    )
    shape = col("shape")
    raw_records = when(
        shape.isNotNull(), csv.records(decode_body("content", "charset"))
    )
    records = (
        skew_aware_join(files, formats, ["source"], ["file_name"], "left")
        .select("*", posexplode_outer(raw_records).alias("record_no", "fields"))
        .filter(
            shape.isNull()
            | (col("record_no") >= when(shape == WIDE_CSV, 1).otherwise(0))
        )
        .withColumn("rate_date", to_date(_get_field("date")))
    )
    rates = (
        to_number(
            when(_get_field("code") == code, _get_field("rate")).otherwise(
                _get_field(code)
            )
        ).alias(name)
        for name, code in RATE_COLUMNS.items()
    )
    max_field_index = coalesce(
        *(
            when(shape == name, max(fields.values()))
            for name, fields in CSV_SCHEMAS.items()
        )
    )
    reason = (
        when(shape.isNull(), "no_csv_source")
        .when(size("fields") <= max_field_index, "too_few_fields")
        .when(col("rate_date").isNull(), "bad_date")
    )
    return records.select(
        *("payload_id", "record_no", "source", "rate_date"),
        trim_to_null(_get_field("name")).alias("currency_name"),
        *rates,
        "file_name",
        reason.alias("reason"),
        when(reason.isNotNull(), col("fields")).alias("fields"),
    )


def _get_field(name: str) -> Column:
    """Return the named field, or null if the record is too short or its shape has no such field."""
    index_by_shape = {
        shape: fields[name] for shape, fields in CSV_SCHEMAS.items() if name in fields
    }
    return get(
        "fields",
        coalesce(
            *(
                when(col("shape") == shape, index)
                for shape, index in index_by_shape.items()
            )
        ),
    )


@job
@temporary_staging()
def ingest_workbook_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the workbooks in `input_dir` into a table with the `sheet_grid` schema and return its non-blank cells.

    Files that are not valid workbooks, or that lack a source or fetch time in the manifest, are quarantined.
    """
    files = read_downloads(spark, input_dir, WORKBOOK_MANIFEST_SCHEMA)
    has_metadata = col("source").isNotNull() & col("fetched_at").isNotNull()
    sheet_rows, errors = read_first_sheets(files.filter(has_metadata), "file_name")
    unmatched = files.filter(~has_metadata).select(
        "file_name", lit("The listing tells no source and time")
    )
    grid = number_grid_rows(sheet_rows)
    invalid = errors.select("file_name", col("error").alias("reason")).union(unmatched)
    with Store.open(spark, output_dir).transaction() as txn:
        landed_grid, _ = run_concurrently(
            spark,
            partial(
                txn[LANDED_GRID].replace,
                grid.select(*DOWNLOAD_KEYS, "row_no", "cells"),
                sheet_rows.select(*DOWNLOAD_KEYS),
            ),
            partial(txn.save, "workbook_quarantine", invalid),
        )
    cells = landed_grid.select(
        *DOWNLOAD_KEYS, "row_no", posexplode("cells").alias("col_no", "cell_text")
    )
    return cells.filter(~is_blank("cell_text"))
