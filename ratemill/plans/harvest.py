"""Shared logic for report jobs: parse payloads once, then derive the report and data quality tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ratemill.functions.dates import month_label
from ratemill.operators.entries import extract_entries, quarantined, unanswered_requests
from ratemill.operators.reports import (
    build_daily_rows,
    report_lines,
    compute_source_outcomes,
)
from ratemill.operators.skew import build_skew_condition
from ratemill.sources.store import Store, StoredTable, Table
from ratemill.vocabulary import SOURCE_MONTH_KEYS
from ratemill.workspace import run_concurrently, stage

REPORT = Table("report", order=("line_no",))
QUARANTINE = Table("quarantine", order=("payload_id", "entry_no"))
UNANSWERED_REQUESTS = Table("unanswered_requests", order=("payload_date", "page_no"))
OUTCOMES = Table("outcomes")


@dataclass(frozen=True)
class Harvest:
    """Parsed payload entries, staged for reuse across multiple outputs."""

    entries: DataFrame
    crowded: Column | None
    shapes: Sequence[str] | None = None

    @classmethod
    def of(
        cls, payloads: DataFrame, specs: DataFrame, shapes: Sequence[str] | None = None
    ) -> "Harvest":
        """Parse the current payload for each request, optionally limited to sources with the given `shapes`."""
        entries = stage(extract_entries(payloads, specs, shapes))
        return cls(entries, build_skew_condition(entries, SOURCE_MONTH_KEYS), shapes)

    def days(self) -> DataFrame:
        return build_daily_rows(self.entries, self.crowded, self.shapes)

    def report(self, load_no: int = 1, days: DataFrame | None = None) -> DataFrame:
        """Build the rows of the `REPORT` table, reusing the already materialized `days` if provided.

        `load_no` identifies the run that wrote each source-month.
        """
        lines = report_lines(self.days() if days is None else days, self.crowded)
        return lines.withColumns(
            {"month_label": month_label("month_start"), "load_no": lit(load_no)}
        )

    def findings(self) -> dict[Table, DataFrame]:
        """Return the data quality tables: quarantined entries and pages, unanswered requests, source-month outcomes."""
        return {
            QUARANTINE: quarantined(self.entries),
            UNANSWERED_REQUESTS: unanswered_requests(self.entries),
            OUTCOMES: compute_source_outcomes(self.entries),
        }

    def publish(self, store: Store, load_no: int = 1) -> DataFrame:
        """Overwrite only these source-months in the report and data quality tables, and return the full report."""
        return self.replace_in(
            store, {REPORT: self.report(load_no), **self.findings()}
        )[REPORT]

    def replace_in(
        self, store: Store, contents: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Overwrite every requested source-month in each table, including those that no longer produce rows."""
        keys = self.entries.select(*SOURCE_MONTH_KEYS).distinct()
        keys = (
            stage(keys) if any(store.note(table.name) for table in contents) else keys
        )
        return write_tables(store, contents, partial(StoredTable.replace, keys=keys))


def write_tables(
    store: Store,
    contents: Mapping[Table, DataFrame],
    write: Callable[[StoredTable, DataFrame], DataFrame],
) -> dict[Table, DataFrame]:
    """Write multiple tables in one transaction using the same `StoredTable` method, and return the stored tables."""
    with store.transaction() as txn:
        write_tasks = (partial(write, txn[table], df) for table, df in contents.items())
        return dict(zip(contents, run_concurrently(store.root.spark, *write_tasks)))
