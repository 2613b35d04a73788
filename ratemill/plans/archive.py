"""Jobs that transform the archive of raw quotes into typed tables and reports."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, when

from ratemill.functions.dates import utc_timestamp_literal, truncate_to_month
from ratemill.functions.expressions import value_for_currency
from ratemill.functions.text import is_blank
from ratemill.jobs import job
from ratemill.operators.filling import (
    placeholder_to_nan,
    forward_fill_days,
    nullify_placeholders,
)
from ratemill.operators.ordering import top_n_per_group
from ratemill.operators.quotes import (
    USABLE,
    filter_report_currencies,
    latest_quote_agg,
    latest_per_day,
    with_parsed_rate,
    with_verdict,
)
from ratemill.operators.reports import (
    REPORT_COLUMNS,
    compute_monthly_summaries,
    report_lines,
)
from ratemill.operators.skew import skew_aware_join, repartition_small_input
from ratemill.plans.harvest import Harvest
from ratemill.plans.spreadsheets import latest_year_tables
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import PARTITION_COLUMNS, Store, Table
from ratemill.vocabulary import RATE_COLUMNS, SOURCE_DAY_KEYS, SOURCE_MONTH_KEYS
from ratemill.workspace import run_concurrently, stage, temporary_staging

USABLE_QUOTES = Table("usable_quotes", order=("currency", "rate_date", "quote_id"))
RATES = Table("rates", order=("currency", "rate_date"))
ARCHIVE_REPORT = Table("archive_report", order=("line_no",))


@job
@temporary_staging()
def normalize_quotes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each archived rate using its source's decimal style, and label invalid quotes with a reason.

    Usable quotes are written to a typed table, and the rest are quarantined with their raw text.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    validated = stage(
        _validate_quotes(
            repartition_small_input(landing.quotes, "quote_id"), landing.specs
        )
    )
    is_usable = col("verdict") == USABLE
    usable = (
        validated.filter(is_usable)
        .drop("rate_text", "verdict")
        .withColumn("month_start", truncate_to_month("rate_date"))
    )
    stored, quarantined = run_concurrently(
        spark,
        partial(
            store[USABLE_QUOTES].overwrite, usable, reduce=lambda df: df.distinct()
        ),
        partial(
            store.save, "quote_quarantine", validated.filter(~is_usable).distinct()
        ),
    )
    all_quotes = stored.withColumn("verdict", lit(USABLE)).unionByName(
        quarantined, allowMissingColumns=True
    )
    return all_quotes.select(
        "quote_id", "source", "rate_date", "currency", "rate", "verdict"
    )


def _validate_quotes(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Add `rate` and `verdict`, keeping `rate_text` only for quotes that fail validation."""
    validated = with_verdict(quotes, specs)
    return validated.withColumn(
        "rate_text", when(col("verdict") != USABLE, col("rate_text"))
    )


@temporary_staging()
def merge_delivery(
    store: Store, quotes: DataFrame, specs: DataFrame, load_no: int
) -> DataFrame:
    """Upsert one batch of quotes into the effective rates table, and return the merged rates.

    The most recently fetched quote for each series and day is kept, regardless of its batch. Batches
    can therefore arrive out of order, and an interrupted load can safely be rerun.
    """
    validated = stage(
        _validate_quotes(repartition_small_input(quotes, "quote_id"), specs).withColumn(
            "load_no", lit(load_no)
        )
    )
    is_usable = col("verdict") == USABLE

    def with_month_start(rates: DataFrame) -> DataFrame:
        return rates.withColumn("month_start", truncate_to_month("rate_date"))

    def deduplicate(combined: DataFrame) -> DataFrame:
        return with_month_start(
            latest_per_day(combined, "load_no", within=PARTITION_COLUMNS)
        )

    rates, _ = run_concurrently(
        store.root.spark,
        partial(
            store[RATES].merge,
            with_month_start(validated.filter(is_usable).drop("rate_text", "verdict")),
            reduce=deduplicate,
        ),
        partial(
            store.save,
            f"delivery_quarantine/load={load_no}",
            validated.filter(~is_usable).distinct(),
        ),
    )
    return rates.select(
        "source", "currency", "rate_date", "rate", "quote_id", "fetched_at", "load_no"
    )


@job
def merge_quotes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, load_no: int = 1
) -> DataFrame:
    """Upsert the quotes in `input_dir` into the effective rates table as a single batch."""
    landing = LandingZone(spark, input_dir)
    return merge_delivery(
        Store.open(spark, output_dir), landing.quotes, landing.specs, load_no
    )


@job
def rate_store_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_from: dt.datetime = dt.datetime(2024, 7, 2),
    second_from: dt.datetime = dt.datetime(2025, 4, 2),
) -> DataFrame:
    """Upsert the archive into the effective rates table in three batches, loading the oldest last.

    Batches are split by fetch time. Corrections replace stored rates; late-arriving older quotes do not.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    is_old = col("fetched_at") < utc_timestamp_literal(first_from)
    is_new = col("fetched_at") >= utc_timestamp_literal(second_from)
    merge_delivery(
        store, landing.quotes.filter(~is_old & ~is_new), landing.specs, load_no=1
    )
    merge_delivery(store, landing.quotes.filter(is_new), landing.specs, load_no=2)
    return merge_delivery(
        store, landing.quotes.filter(is_old), landing.specs, load_no=3
    )


@job
def pivot_mean_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot quotes to one row per source and day, with the mean USD rate and the mean EUR rate."""
    landing = LandingZone(spark, input_dir)
    parsed = with_parsed_rate(filter_report_currencies(landing.quotes), landing.specs)
    daily_means = (
        parsed.select(
            *SOURCE_DAY_KEYS,
            "quote_id",
            *(
                value_for_currency(code).alias(name)
                for name, code in RATE_COLUMNS.items()
            ),
        )
        .groupBy(*SOURCE_DAY_KEYS, "quote_id")
        .agg(*(F.max(rate).alias(rate) for rate in RATE_COLUMNS))
        .groupBy(*SOURCE_DAY_KEYS)
        .agg(
            *(avg(rate).alias(rate) for rate in RATE_COLUMNS),
            count("usd_rate").alias("n_usd"),
            count("eur_rate").alias("n_eur"),
        )
    )
    return daily_means.filter(col("n_usd") + col("n_eur") > 0)


def build_archive_days(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Build daily rows for the archived months, handling missing days with each source's `fill` strategy.

    `number` forward-fills the last parseable rate. `text` also forward-fills placeholders, so the missing
    days after a placeholder are null too. Other sources keep only the days that have a rate.
    """
    uses_text_fill = col("fill") == "text"
    value = when(
        uses_text_fill, placeholder_to_nan(col("rate"), ~is_blank("rate_text"))
    ).otherwise(col("rate"))
    daily_rates = (
        with_parsed_rate(filter_report_currencies(quotes), specs, ["fill"])
        .groupBy(*SOURCE_DAY_KEYS, "fill")
        .agg(
            *(
                latest_quote_agg(value_for_currency(code, value))["rate"].alias(name)
                for name, code in RATE_COLUMNS.items()
            )
        )
        .filter(uses_text_fill | coalesce(*RATE_COLUMNS).isNotNull())
    )
    filled = forward_fill_days(
        daily_rates,
        ["source"],
        list(RATE_COLUMNS),
        only_if=col("fill").isin("text", "number"),
    )
    return nullify_placeholders(filled, *RATE_COLUMNS).select(
        *SOURCE_DAY_KEYS, truncate_to_month("rate_date"), *RATE_COLUMNS
    )


@job
def archive_monthly_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the reports for all archived months, quarantining quotes with an unknown source or no date."""
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    daily_rows = build_archive_days(landing.quotes, landing.specs).withColumn(
        "repeat_no", lit(1)
    )
    report = report_lines(daily_rows, crowded=None).select(*REPORT_COLUMNS)

    known_sources = landing.specs.select("source", lit(True).alias("is_known"))
    reason = when(col("is_known").isNull(), "unknown_source").when(
        col("rate_date").isNull(), "no_date"
    )
    validated = skew_aware_join(
        landing.quotes, known_sources, ["source"], ["quote_id"], "left"
    ).withColumn("reason", reason)
    quarantined = (
        validated.filter(col("reason").isNotNull()).drop("is_known").distinct()
    )

    writes = partial(store[ARCHIVE_REPORT].overwrite, report), partial(
        store.save, "unplaced_quotes", quarantined
    )
    return run_concurrently(spark, *writes)[0]


@job
@temporary_staging()
def monthly_average_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a consolidated history of monthly averages, using the highest-priority `origin` for each source-month.

    Averages computed from landed payloads take precedence, followed by archive averages, then published ones.
    """
    landing = LandingZone(spark, input_dir)

    def compute_payload_averages() -> DataFrame:
        return stage(
            compute_monthly_summaries(
                Harvest.of(landing.payloads, landing.specs).days()
            )
        )

    def compute_archive_averages() -> DataFrame:
        return stage(
            compute_monthly_summaries(build_archive_days(landing.quotes, landing.specs))
        )

    def load_published_averages() -> DataFrame:
        published = latest_year_tables(landing).withColumn(
            "month_start", truncate_to_month("period")
        )
        return published.withColumnsRenamed(
            {"usd_average": "avg_usd", "eur_average": "avg_eur"}
        )

    origins = {
        "payload": compute_payload_averages,
        "archive": compute_archive_averages,
        "published": load_published_averages,
    }
    labelled_dfs = (
        averages.withColumns({"origin": lit(origin), "preference": lit(preference)})
        for preference, (origin, averages) in enumerate(
            zip(origins, run_concurrently(spark, *origins.values()))
        )
    )
    candidates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    preferred = top_n_per_group(
        candidates, SOURCE_MONTH_KEYS, [col("preference"), desc("row_no")]
    )
    usd, eur = col("avg_usd"), col("avg_eur")
    panel = preferred.select(
        *SOURCE_MONTH_KEYS,
        "origin",
        usd,
        eur,
        when((usd > 0) & (eur > 0), eur / usd).alias("eur_in_usd"),
    )
    return Store.open(spark, output_dir).save("monthly_average_panel", panel)
