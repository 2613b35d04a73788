"""Backfill reports across many months, resume interrupted runs, and reprocess late-arriving payloads."""

import datetime as dt
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, trunc

from ratemill.functions.dates import (
    utc_timestamp_literal,
    month_label,
    truncate_to_month,
)
from ratemill.jobs import job
from ratemill.operators.payloads import filter_month_range, is_successful_fetch
from ratemill.operators.reports import REPORT_COLUMNS, compute_monthly_summaries
from ratemill.operators.skew import skew_aware_join
from ratemill.plans.harvest import REPORT, Harvest, write_tables
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store, StoredTable, Table
from ratemill.vocabulary import SOURCE_MONTH_KEYS
from ratemill.workspace import stage, temporary_staging

DAILY = Table("daily", order=("rate_date", "repeat_no"))
MONTHLY = Table("monthly")

# Months committed per batch. An interrupted backfill loses at most one batch of work.
MONTHS_PER_STEP = 12


@job
@temporary_staging()
def backfill_all_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily rates, reports and monthly averages for every source and landed month in a single pass.

    Returns the monthly table. `month_no` orders each source's months, since their labels do not sort chronologically.
    """
    landing = LandingZone(spark, input_dir)
    harvest = Harvest.of(landing.payloads, landing.specs)
    with Store.open(spark, output_dir).transaction() as txn:
        daily = write_tables(
            txn, {DAILY: harvest.days(), **harvest.findings()}, StoredTable.overwrite
        )[DAILY]
        monthly = compute_monthly_summaries(daily, "shape").select(
            *SOURCE_MONTH_KEYS,
            "shape",
            month_label("month_start").alias("month_label"),
            row_number()
            .over(Window.partitionBy("source").orderBy("month_start"))
            .alias("month_no"),
            *("n_days", "n_usd", "n_eur", "avg_usd", "avg_eur"),
        )
        contents = {MONTHLY: monthly, REPORT: harvest.report(days=daily)}
        return write_tables(txn, contents, StoredTable.overwrite)[MONTHLY]


class Backfill:
    """A checkpointed backfill that can be interrupted at any point and resumed.

    Each month is marked complete in the same transaction that commits its data.
    """

    _NOTE = "finished_months"

    def __init__(self, store: Store):
        self._store = store

    def finished(self) -> dict[dt.date, int]:
        """Return a mapping from each completed month to the attempt number that completed it."""
        return {
            dt.date.fromisoformat(month): attempt
            for month, attempt in self._store.note(self._NOTE, {}).items()
        }

    def read(self) -> DataFrame:
        """Read the report for the completed months."""
        return (
            self._store[REPORT]
            .read(self.finished())
            .select(*REPORT_COLUMNS, col("load_no").alias("attempt"))
        )

    def attempt(self, payloads: DataFrame, specs: DataFrame) -> None:
        """Process all pending months in `payloads` in batches, oldest first."""
        completed_months = self.finished()
        attempt = self._store.note("backfill_attempts", 0) + 1
        landed_months = _collect_months(
            payloads.select(truncate_to_month("payload_date"))
        )
        pending_months = [
            month for month in landed_months if month not in completed_months
        ]
        while pending_months or not self._store[REPORT].exists():
            batch = pending_months[:MONTHS_PER_STEP]
            pending_months = pending_months[MONTHS_PER_STEP:]
            with temporary_staging():
                self._finish(
                    batch, Harvest.of(_filter_months(payloads, batch), specs), attempt
                )

    def _finish(
        self, months: Sequence[dt.date], harvest: Harvest, attempt: int
    ) -> None:
        contents = {REPORT: harvest.report(load_no=attempt), **harvest.findings()}
        with self._store.transaction() as txn:
            write_tables(
                txn, contents, partial(StoredTable.replace_months, months=months)
            )
            txn.set_note(
                self._NOTE,
                txn.note(self._NOTE, {}) | dict.fromkeys(map(str, months), attempt),
            )
            txn.set_note("backfill_attempts", attempt)


class _SimulatedCrash(Exception):
    """Raised to abort a transaction when simulating crash recovery."""


def _collect_months(rows: DataFrame) -> list[dt.date]:
    return sorted(month for (month,) in rows.select("month_start").distinct().collect())


def _filter_months(payloads: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Filter payloads to the given months. The extra range predicate enables file skipping."""
    in_range = (
        filter_month_range(payloads, min(months), max(months)) if months else payloads
    )
    return in_range.filter(trunc("payload_date", "month").isin(list(months)))


@job
def resume_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build reports for landed months that are still pending, and return the report for all completed months."""
    landing = LandingZone(spark, input_dir)
    backfill = Backfill(Store.open(spark, output_dir))
    backfill.attempt(landing.payloads, landing.specs)
    return backfill.read()


@job
@temporary_staging()
def backfill_restart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stop_in: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Simulate crash recovery: abort a new backfill with the `stop_in` month partially written, then resume it.

    Except for `attempt`, the result matches an uninterrupted backfill.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    if not store[REPORT].exists():
        month = stop_in.replace(day=1)
        day = col("payload_date")
        Backfill(store).attempt(landing.payloads.filter(day < month), landing.specs)
        partial_month = Harvest.of(
            landing.payloads.filter(day.between(month, month.replace(day=15))),
            landing.specs,
        )
        with suppress(_SimulatedCrash), store.transaction() as txn:
            txn[REPORT].replace_months(partial_month.report(), [month])
            raise _SimulatedCrash
    return resume_backfill(spark, input_dir, store.root.path)


@job
@temporary_staging()
def rebuild_late_months(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    fetched_from: dt.datetime,
    load_no: int = 2,
) -> DataFrame:
    """Rebuild only the source-months with a successful fetch at or after `fetched_from`.

    Each is recomputed from all of its payloads and fully overwritten, so one that now yields no rows is deleted.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    late_payloads = landing.payloads.filter(
        is_successful_fetch()
        & (col("fetched_at") >= utc_timestamp_literal(fetched_from))
    )
    affected_keys = stage(
        late_payloads.select("source", truncate_to_month("payload_date")).distinct()
    )
    candidates = _filter_months(
        landing.payloads, _collect_months(affected_keys)
    ).withColumn("month_start", truncate_to_month("payload_date"))
    payloads = skew_aware_join(
        candidates, affected_keys, SOURCE_MONTH_KEYS, ["payload_id"], "left_semi"
    ).drop("month_start")
    report = Harvest.of(payloads, landing.specs).publish(store, load_no)
    return report.select(*REPORT_COLUMNS, "load_no")


@job
@temporary_staging()
def report_rerun_overwrite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    late_from: dt.datetime = dt.datetime(2026, 2, 2),
) -> DataFrame:
    """Write the report from fetches before `late_from`, then overwrite the source-months affected by later fetches.

    Overwritten source-months have `load_no` 2. Otherwise, the result matches a single run over all payloads.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    Harvest.of(
        landing.payloads.filter(col("fetched_at") < utc_timestamp_literal(late_from)),
        landing.specs,
    ).publish(store)
    return rebuild_late_months(spark, input_dir, store.root.path, late_from)
