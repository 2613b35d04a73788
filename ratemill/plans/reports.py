"""Monthly report jobs: daily USD and EUR rates for each source and month, plus a summary line with their means.

Each job also writes the data it rejected (see `Harvest.findings`) and isolates failures, so that one source
cannot affect another. Rerunning a job overwrites its previous output.
"""

import dataclasses
import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratemill import vocabulary
from ratemill.functions.dates import reporting_window
from ratemill.jobs import job
from ratemill.operators.entries import extract_entries
from ratemill.operators.payloads import filter_month_range
from ratemill.operators.reports import REPORT_COLUMNS, compute_source_outcomes
from ratemill.plans.harvest import OUTCOMES, REPORT, Harvest, write_tables
from ratemill.plans.spreadsheets import publish_year_tables
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store, StoredTable, Table
from ratemill.vocabulary import PAYLOAD_SHAPES
from ratemill.workspace import run_concurrently, temporary_staging

_LABELLED_LINE_COLUMNS = ("month_label", "line_no", "date_text", "usd_rate", "eur_rate")


@job
@temporary_staging()
def monthly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Build and write the report for all sources for the calendar month before `as_of`.

    This is the job to schedule. It validates the input schemas, overwrites only that month in the report and
    findings tables, and refreshes the twelve-month table for the spreadsheet sources.
    """
    landing = LandingZone(spark, input_dir)
    landing.check("source_spec", "raw_payload", "sheet_grid")
    first_day, last_day = reporting_window(as_of)

    def publish_month(store: Store) -> None:
        harvest = Harvest.of(
            filter_month_range(landing.payloads, first_day, last_day), landing.specs
        )
        outputs = {REPORT: harvest.report(), **harvest.findings()}
        outputs[OUTCOMES] = _add_missing_sources(
            outputs[OUTCOMES], landing.specs, first_day
        )
        write_tables(
            store, outputs, partial(StoredTable.replace_months, months=[first_day])
        )

    with Store.open(spark, output_dir).transaction() as txn:
        run_concurrently(
            spark,
            partial(publish_month, txn),
            partial(publish_year_tables, landing, txn),
        )
    return (
        txn[REPORT]
        .read([first_day])
        .select("source", "shape", "month_start", *_LABELLED_LINE_COLUMNS)
    )


def _add_missing_sources(
    outcomes: DataFrame, specs: DataFrame, month: dt.date
) -> DataFrame:
    """Add a `not_landed` outcome for sources that should have a report but have no requests."""
    expected = specs.filter(col("shape").isin(*PAYLOAD_SHAPES)).select(
        "source", "shape"
    )
    all_sources = outcomes.join(expected, ["source", "shape"], "full").withColumn(
        "month_start", lit(month)
    )
    return (
        all_sources.fillna({"outcome": "not_landed"}).fillna(0).select(outcomes.columns)
    )


@job
@temporary_staging()
def source_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    source: str,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """Build and write a single source's reports for the full months from `first_day` to `last_day`."""
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    source_filter = col("source") == source
    payloads = filter_month_range(landing.payloads, first_day, last_day).filter(
        source_filter
    )
    Harvest.of(payloads, landing.specs.filter(source_filter)).publish(store)
    in_window = col("month_start").between(first_day.replace(day=1), last_day)
    return store[REPORT].read_source(source).filter(in_window).select(*REPORT_COLUMNS)


@job
@temporary_staging()
def date_window_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    date_from: dt.date = dt.date(2025, 11, 16),
    date_to: dt.date = dt.date(2026, 2, 10),
    sources: list[str] | None = None,
) -> DataFrame:
    """Build a date window report for `sources` (default: all), with monthly means over only the days in the window.

    Forward-filling and trimming apply to full months, so a rate may be carried forward from before the window. The
    report and its findings are written under `windows/<date_from>_<date_to>` and never overwrite full-month data.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    source_filter = lit(True) if sources is None else col("source").isin(sources)
    harvest = Harvest.of(
        filter_month_range(landing.payloads, date_from, date_to).filter(source_filter),
        landing.specs,
    )
    report = harvest.report(
        days=harvest.days().filter(col("rate_date").between(date_from, date_to))
    )
    outputs = {REPORT: report, **harvest.findings()}
    to_window_table = partial(window_table, date_from=date_from, date_to=date_to)
    stored = harvest.replace_in(
        store, {to_window_table(table): df for table, df in outputs.items()}
    )
    return (
        stored[to_window_table(REPORT)]
        .filter(source_filter)
        .select("source", "month_start", *_LABELLED_LINE_COLUMNS)
    )


def window_table(table: Table, date_from: dt.date, date_to: dt.date) -> Table:
    """Return the window-specific version of a report or findings table, as written by `date_window_report`."""
    return dataclasses.replace(
        table, name=f"windows/{date_from}_{date_to}/{table.name}"
    )


@job
def run_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return, for each source and landed month, whether its requests succeeded and produced a usable report."""
    landing = LandingZone(spark, input_dir)
    return compute_source_outcomes(extract_entries(landing.payloads, landing.specs))


@temporary_staging()
def shape_report(
    spark: SparkSession, input_dir: str, output_dir: str | None, shape: str
) -> DataFrame:
    """Build and write reports for all landed months of the sources with the given shape."""
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    report = Harvest.of(landing.payloads, landing.specs, [shape]).publish(store)
    return report.filter(col("shape") == shape).select(*REPORT_COLUMNS)


@job
def daily_table_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one HTML table per day, whose first two rows after the header are USD and EUR."""
    return shape_report(spark, input_dir, output_dir, vocabulary.DAILY_TABLE)


@job
def range_table_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one HTML table per month, with a date and both rates in each row."""
    return shape_report(spark, input_dir, output_dir, vocabulary.RANGE_TABLE)


@job
def labelled_page_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources whose daily page labels rates by currency code. Days missing a rate are quarantined."""
    return shape_report(spark, input_dir, output_dir, vocabulary.LABELLED_PAGE)


@job
def class_cells_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one page per currency, where CSS classes identify the date and rate cells."""
    return shape_report(spark, input_dir, output_dir, vocabulary.CLASS_CELLS)


@job
def paged_class_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one paginated listing per currency, where CSS classes identify the rows."""
    return shape_report(spark, input_dir, output_dir, vocabulary.PAGED_CLASS)


@job
def paged_table_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one paginated table containing both currencies."""
    return shape_report(spark, input_dir, output_dir, vocabulary.PAGED_TABLE)


@job
def json_rate_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one JSON response per day and currency. A failed fetch leaves only that rate null."""
    return shape_report(spark, input_dir, output_dir, vocabulary.JSON_RATE)


@job
def wide_csv_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one CSV record per business day, forward-filling the published rates on other days."""
    return shape_report(spark, input_dir, output_dir, vocabulary.WIDE_CSV)


@job
def long_csv_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on sources with one CSV record per quote: average duplicates, fill gaps and trim the padding days."""
    return shape_report(spark, input_dir, output_dir, vocabulary.LONG_CSV)
