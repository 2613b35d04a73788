"""Gate report publication on data quality checks, and reprocess reports built with an incorrect date format."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    size,
    when,
)

from ratemill.functions.dates import truncate_to_month
from ratemill.jobs import job
from ratemill.operators.entries import unanswered_requests
from ratemill.operators.reports import get_summary_lines
from ratemill.operators.skew import skew_aware_join
from ratemill.plans.harvest import OUTCOMES, QUARANTINE, REPORT, Harvest
from ratemill.plans.page_audits import (
    infer_date_format,
    layout_drift_audit,
    validate_currency_menus,
    pagination_audit,
)
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store, Table
from ratemill.vocabulary import RATE_COLUMNS, SOURCE_MONTH_KEYS
from ratemill.workspace import run_concurrently, stage, temporary_staging

PUBLISHED = Table("published_report", order=("line_no",))
HELD = Table("held_report", order=("line_no",))
RELEASE_CHECKS = Table("release_checks")
FORMAT_CORRECTIONS = Table("format_corrections", monthly=False)

CHECKS = ("incomplete", "wrong_currency", "implausible")


@job
@temporary_staging()
def report_release_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_ratio: float = 5,
) -> DataFrame:
    """Validate each source-month's report, publish those that pass, and hold the rest with their failure reasons.

    A month is `incomplete` if a request has no successful response or a listing is missing a page, and is flagged
    `wrong_currency` if a page shows a different currency from the one it was parsed as. It is `implausible` if a
    currency has no rate, a non-positive rate, or a rate above `max_ratio` times its minimum. Holding a month leaves
    its previously published version unchanged.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    harvest, faults = run_concurrently(
        spark,
        lambda: Harvest.of(landing.payloads, landing.specs),
        lambda: _find_page_faults(spark, input_dir),
    )
    failed_requests = unanswered_requests(harvest.entries).select(
        *SOURCE_MONTH_KEYS, lit("incomplete")
    )
    report = stage(harvest.report())
    checks = stage(
        _run_release_checks(report, faults.union(failed_requests), max_ratio)
    )

    reasons = array_compact(
        array(*(when(col(check), check) for check in CHECKS))
    ).alias("reasons")
    report_lines = skew_aware_join(
        report,
        checks.select(*SOURCE_MONTH_KEYS, reasons),
        SOURCE_MONTH_KEYS,
        ["line_no"],
    )
    is_valid = size("reasons") == 0
    valid_months = checks.filter("published").select(*SOURCE_MONTH_KEYS)
    with store.transaction() as txn:
        run_concurrently(
            spark,
            lambda: txn[PUBLISHED].replace(
                report_lines.filter(is_valid).drop("reasons"), valid_months
            ),
            lambda: harvest.replace_in(
                txn, {HELD: report_lines.filter(~is_valid), RELEASE_CHECKS: checks}
            ),
        )
    means = (
        get_summary_lines(store[PUBLISHED].read())
        .drop("n_days")
        .withColumn("published", lit(True))
    )
    check_results = (
        store[RELEASE_CHECKS]
        .read()
        .join(means, [*SOURCE_MONTH_KEYS, "published"], "left")
    )
    return check_results.select(*checks.columns, "avg_usd", "avg_eur")


def _find_page_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the page audits and return one row per failing source-month and `fault`."""
    findings = [
        (
            pagination_audit(spark, input_dir).filter("n_missing > 0 OR has_more"),
            "incomplete",
        ),
        (
            layout_drift_audit(spark, input_dir).filter("problem = 'wrong_currency'"),
            "wrong_currency",
        ),
        (
            validate_currency_menus(spark, input_dir).filter(
                "verdict = 'wrong_currency'"
            ),
            "wrong_currency",
        ),
    ]
    faults = (
        df.select(
            "source", truncate_to_month("payload_date"), lit(fault).alias("fault")
        )
        for df, fault in findings
    )
    return stage(reduce(DataFrame.union, faults).distinct())


def _run_release_checks(
    report: DataFrame, faults: DataFrame, max_ratio: float
) -> DataFrame:
    def is_plausible(rate_col: str) -> Column:
        return coalesce(
            (F.min(rate_col) > 0) & (F.max(rate_col) <= max_ratio * F.min(rate_col)),
            lit(False),
        )

    days_by_month = report.filter(col("rate_date").isNotNull()).groupBy(
        *SOURCE_MONTH_KEYS
    )
    monthly_stats = days_by_month.agg(
        count("*").alias("n_days"),
        (~least(*map(is_plausible, RATE_COLUMNS))).alias("implausible"),
    )
    fault_flags = faults.groupBy(*SOURCE_MONTH_KEYS).agg(
        *(F.max(col("fault") == check).alias(check) for check in CHECKS[:2])
    )
    check_results = monthly_stats.join(
        fault_flags, list(SOURCE_MONTH_KEYS), "left"
    ).fillna(False)
    return check_results.select(
        *SOURCE_MONTH_KEYS, "n_days", *CHECKS, (~greatest(*CHECKS)).alias("published")
    )


@job
@temporary_staging()
def correct_date_formats(
    spark: SparkSession, input_dir: str, output_dir: str | None, load_no: int = 2
) -> DataFrame:
    """Reprocess the stored months of sources whose inferred date format differs from the declared one.

    Entries that now parse are released from quarantine. The corrections are written and returned;
    the landed specs are not modified. The job is idempotent.
    """
    landing = LandingZone(spark, input_dir)
    inferred = infer_date_format(spark, input_dir).select(
        "source", col("best_format").alias("new_format")
    )
    mismatched_specs = stage(
        landing.specs.join(inferred, "source").filter("new_format != date_format")
    )
    payloads = skew_aware_join(
        landing.payloads,
        mismatched_specs.select("source"),
        ["source"],
        ["payload_id"],
        "left_semi",
    )
    harvest = Harvest.of(
        payloads, mismatched_specs.withColumn("date_format", col("new_format"))
    )
    corrections = mismatched_specs.select(
        "source", col("date_format").alias("old_format"), "new_format"
    )
    with Store.open(spark, output_dir).transaction() as txn:
        harvest.publish(txn, load_no)
        return txn[FORMAT_CORRECTIONS].replace(
            corrections, corrections.select("source")
        )


@job
@temporary_staging()
def quarantine_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reports using the declared date formats, apply format corrections, and compare the results.

    Returns one row per source-month with a successful request, counting its quarantined entries and report days
    before and after the corrections.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    Harvest.of(landing.payloads, landing.specs).publish(store)
    stats_before = _snapshot_table_stats(store, "before").drop("avg_usd", "avg_eur")
    corrections = correct_date_formats(spark, input_dir, store.root.path)
    changes = stats_before.join(
        _snapshot_table_stats(store, "after"), list(SOURCE_MONTH_KEYS)
    ).join(corrections, "source", "left")
    count_columns = (
        f"{metric}_{suffix}"
        for metric in ("quarantined", "days")
        for suffix in ("before", "after")
    )
    return changes.select(
        *SOURCE_MONTH_KEYS, "new_format", *count_columns, "avg_usd", "avg_eur"
    )


def _snapshot_table_stats(store: Store, suffix: str) -> DataFrame:
    """Return a snapshot of the tables' counts and means. Later writes create new files, so they do not affect it."""
    quarantined_col = f"quarantined_{suffix}"
    days_col = f"days_{suffix}"
    fetched_months = (
        store[OUTCOMES]
        .read()
        .filter("n_readable + n_quarantined > 0")
        .select(*SOURCE_MONTH_KEYS)
    )
    quarantine_counts = (
        store[QUARANTINE]
        .read()
        .groupBy(*SOURCE_MONTH_KEYS)
        .agg(count("*").alias(quarantined_col))
    )
    summaries = get_summary_lines(store[REPORT].read()).withColumnRenamed(
        "n_days", days_col
    )
    stats = fetched_months.join(
        quarantine_counts, list(SOURCE_MONTH_KEYS), "left"
    ).join(summaries, list(SOURCE_MONTH_KEYS), "left")
    return stats.fillna(0, [quarantined_col, days_col])
