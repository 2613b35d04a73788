"""Export reports as CSV sheets or as one XLSX workbook per source."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    get,
    inline,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from ratemill.functions.dates import reporting_window
from ratemill.functions.numbers import format_four_decimals
from ratemill.jobs import job
from ratemill.operators.grids import YEAR_TABLE_COLUMNS
from ratemill.operators.skew import skew_aware_join
from ratemill.plans.harvest import REPORT, Harvest
from ratemill.plans.reports import monthly_run
from ratemill.plans.spreadsheets import YEAR_TABLES, latest_year_tables
from ratemill.sources import xlsx
from ratemill.sources.files import read_files
from ratemill.sources.landing import LandingZone
from ratemill.sources.sheets import read_sheets, write_sheets
from ratemill.sources.store import Store
from ratemill.sources.workbooks import read_first_sheets, write_workbooks
from ratemill.vocabulary import SOURCE_MONTH_KEYS, YEAR_SHEET_NAME
from ratemill.workspace import run_concurrently, stage, temporary_staging

# Header rows for the monthly and yearly sheets, and the summary placeholder for a month with no rates.
MONTH_SHEET_HEADER = ("date", "usd_rate", "eur_rate")
YEAR_SHEET_HEADER = ("Period", *YEAR_TABLE_COLUMNS.values())
MISSING_AVERAGE_TEXT = "nan"

WORKBOOKS_DIR = "workbooks"


def format_sheet_lines(report: DataFrame) -> DataFrame:
    """Format a stored report as strings, with one sheet per source-month."""

    def format_rate(rate_col: str) -> Column:
        return coalesce(
            format_four_decimals(rate_col),
            when(F.col("rate_date").isNull(), MISSING_AVERAGE_TEXT),
        )

    return report.select(
        *SOURCE_MONTH_KEYS,
        "line_no",
        F.col("month_label").alias("sheet_name"),
        "date_text",
        format_rate("usd_rate").alias("usd_text"),
        format_rate("eur_rate").alias("eur_text"),
    )


def workbook_name(source: Column | str = "source") -> Column:
    """Build a filesystem-safe file name from a sanitized prefix of the source name and a hash of the full name."""
    slug = regexp_replace(substring(source, 1, 40), "[^A-Za-z0-9]+", "-")
    return format_string("rates_%s_%s.xlsx", slug, substring(sha2(source, 256), 1, 24))


def publish_workbooks(
    report: DataFrame,
    year_tables: DataFrame | None,
    store: Store,
    max_lines: int = xlsx.MAX_LINES,
) -> DataFrame:
    """Write one XLSX workbook per source to the store's `workbooks` directory, and list the written sheets.

    If any sheet exceeds `max_lines`, the source's existing workbook is left unchanged and an `error`
    is recorded for it in the `workbook_sheets` table.
    """
    lines = format_sheet_lines(report).select(
        *("source", "sheet_name", "line_no"),
        array("date_text", "usd_text", "eur_text").alias("texts"),
        lit(None).cast("array<double>").alias("numbers"),
        F.col("month_start").alias("sheet_order"),
    )
    if year_tables is not None:
        line_no = row_number().over(Window.partitionBy("source").orderBy("row_no"))
        cells = array("period_text"), array(*YEAR_TABLE_COLUMNS)
        lines = lines.union(
            year_tables.select(
                "source", lit(YEAR_SHEET_NAME), line_no, *cells, lit(None)
            )
        )
    lines = _prepend_headers(lines).withColumn("file_name", workbook_name())
    write_results = store.save(
        "workbook_sheets", write_workbooks(lines, store.root / WORKBOOKS_DIR, max_lines)
    )
    return write_results.filter(F.col("error").isNull()).drop("error")


def _build_report(landing: LandingZone) -> DataFrame:
    return Harvest.of(landing.payloads, landing.specs).report()


@job
@temporary_staging()
def report_sheet_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export reports for all landed months as CSV sheets with four-decimal rates, and read their lines back."""
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    lines = format_sheet_lines(stage(_build_report(landing)))
    sheet_no = row_number().over(Window.partitionBy("source").orderBy("month_start"))
    sheets = lines.filter("line_no = 1").select(
        *SOURCE_MONTH_KEYS, sheet_no.alias("sheet_no")
    )
    write_sheets(
        skew_aware_join(lines, sheets, SOURCE_MONTH_KEYS, ["line_no"]),
        store.root / "sheets",
    )
    return read_sheets(store.root / "sheets")


@job
@temporary_staging()
def workbook_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one XLSX workbook per source, with a sheet for each landed month, and list the written sheets.

    A spreadsheet source gets a single sheet with its twelve-month table instead.
    """
    landing = LandingZone(spark, input_dir)
    report, year_tables = run_concurrently(
        spark, partial(_build_report, landing), partial(latest_year_tables, landing)
    )
    return publish_workbooks(report, year_tables, Store.open(spark, output_dir))


@job
def monthly_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None, as_of: dt.date
) -> DataFrame:
    """Export the data stored in `input_dir` for the month before `as_of` as one workbook per source."""
    input_store, (month, _) = Store.open(spark, input_dir), reporting_window(as_of)
    year_tables = (
        input_store[YEAR_TABLES].read() if input_store[YEAR_TABLES].exists() else None
    )
    return publish_workbooks(
        input_store[REPORT].read([month]), year_tables, Store.open(spark, output_dir)
    )


@job
def monthly_workbook_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Run the full monthly pipeline: write the report for the month before `as_of` and export each source's workbook.

    A source with no rows keeps its existing workbook. Returns the lines read back from the files, excluding headers.
    """
    store = Store.open(spark, output_dir)
    monthly_run(spark, input_dir, store.root.path, as_of)
    written_sheets = monthly_workbooks(spark, store.root.path, store.root.path, as_of)
    files = read_files(spark, (store.root / WORKBOOKS_DIR).path)
    files = skew_aware_join(
        files,
        written_sheets.select("file_name", "source", "sheet_name"),
        ["file_name"],
        ["file_name"],
    )
    lines, _ = read_first_sheets(files, "file_name")

    is_year_sheet = F.col("sheet_name") == YEAR_SHEET_NAME
    text_cols = (
        when(~is_year_sheet, get("cells", i)).alias(name)
        for i, name in enumerate(("usd_text", "eur_text"), 1)
    )
    numeric_cols = {
        name: when(is_year_sheet, get("cells", i).cast("double"))
        for i, name in enumerate(YEAR_TABLE_COLUMNS, 1)
    }
    return lines.filter("line_no > 1").select(
        "source",
        (F.col("line_no") - 1).cast("int").alias("line_no"),
        "sheet_name",
        get("cells", 0).alias("date_text"),
        *text_cols,
        *(col.alias(name) for name, col in numeric_cols.items()),
    )


def _prepend_headers(lines: DataFrame) -> DataFrame:
    """Insert a header row before each sheet's first line, incrementing the existing line numbers by one."""
    month_header = when(F.col("numbers").isNull(), lit(list(MONTH_SHEET_HEADER)))
    header = struct(
        lit(1).alias("line_no"),
        month_header.otherwise(lit(list(YEAR_SHEET_HEADER))).alias("texts"),
        lit(None).cast("array<double>").alias("numbers"),
    )
    shifted_line = struct((F.col("line_no") + 1).alias("line_no"), "texts", "numbers")
    output_lines = when(F.col("line_no") == 1, array(header, shifted_line)).otherwise(
        array(shifted_line)
    )
    return lines.select("source", "sheet_order", "sheet_name", inline(output_lines))
