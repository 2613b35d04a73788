"""Data quality audits of the quote archive: duplicates, gaps, late corrections and unparseable rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    day,
    explode,
    inline,
    lag,
    last,
    last_day,
    lead,
    lit,
    max_by,
    shiftleft,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from ratemill.functions.dates import truncate_to_month, month_starts
from ratemill.functions.text import trim_whitespace
from ratemill.jobs import job
from ratemill.operators.quotes import (
    series_window,
    filter_series_quotes,
    latest_quote_agg,
    get_effective_rate_pairs,
    get_effective_rates,
    with_parsed_rate,
)
from ratemill.operators.skew import repartition_small_input
from ratemill.sources.landing import LandingZone
from ratemill.vocabulary import (
    RATE_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SOURCE_MONTH_KEYS,
)
from ratemill.workspace import stage

# Minimum share of all unparseable values for one to be reported. The sketch's count error is below 0.1% of that total.
FREQUENT_SHARE_THRESHOLD = 0.0075
MAX_TRACKED_TEXTS = 2000


@job
def duplicate_quote_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days on which a series has multiple quote rows, and distinguish harmless duplicates from conflicts.

    `redelivered` means one quote was ingested repeatedly, `refetched` that several quotes agree, `conflict` that rates differ.
    """
    landing = LandingZone(spark, input_dir)
    parsed = with_parsed_rate(
        filter_series_quotes(landing.quotes), landing.specs, how="left"
    )
    quotes = parsed.groupBy(*SERIES_DAY_KEYS, "quote_id").agg(
        count("*").alias("n_rows"), F.max("rate").alias("rate")
    )
    daily_stats = quotes.groupBy(*SERIES_DAY_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_quotes"),
        count_distinct("rate").alias("n_values"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    kind = (
        when(col("n_quotes") == 1, "redelivered")
        .when(col("n_values") > 1, "conflict")
        .otherwise("refetched")
    )
    return daily_stats.filter(col("n_rows") > 1).withColumn("kind", kind)


@job
def coverage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check per source and month whether USD and EUR cover the same days, and count the days with neither.

    Months without any rate are included if they fall between a source's first and last quoted month.
    """
    landing = LandingZone(spark, input_dir)
    has_usd = col("usd_rate").isNotNull()
    has_eur = col("eur_rate").isNotNull()
    count_conditions = {"n_usd": has_usd, "n_eur": has_eur, "n_both": has_usd & has_eur}
    monthly_counts = (
        get_effective_rate_pairs(landing.quotes, landing.specs)
        .groupBy("source", trunc("rate_date", "month").alias("quoted_month"))
        .agg(
            *(
                count_if(condition).cast("int").alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    next_quoted_month = lead("quoted_month").over(
        Window.partitionBy("source").orderBy("quoted_month")
    )
    month_ranges = monthly_counts.withColumn(
        "until", coalesce(add_months(next_quoted_month, -1), "quoted_month")
    )
    is_quoted = col("month_start") == col("quoted_month")
    coverage = month_ranges.withColumn(
        "month_start", explode(month_starts("quoted_month", "until"))
    ).select(
        *SOURCE_MONTH_KEYS,
        day(last_day("month_start")).alias("n_calendar_days"),
        *(
            when(is_quoted, col(name)).otherwise(0).alias(name)
            for name in count_conditions
        ),
    )
    n_either = col("n_usd") + col("n_eur") - col("n_both")
    return coverage.withColumns(
        {
            "n_neither": col("n_calendar_days") - n_either,
            "ragged": n_either > col("n_both"),
        }
    )


@job
def series_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each series' date range, latest rate, longest gap and lag behind the most up-to-date series."""
    landing = LandingZone(spark, input_dir)
    rates = get_effective_rates(landing.quotes, landing.specs)
    gaps = rates.withColumn(
        "gap", datediff(lead("rate_date").over(series_window()), "rate_date") - 1
    )
    longest_then_earliest = shiftleft(col("gap").cast("long"), 32) - unix_date(
        "rate_date"
    )
    series_stats = stage(
        gaps.groupBy(*SERIES_KEYS).agg(
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            count("*").alias("n_days"),
            max_by("rate", "rate_date").alias("last_rate"),
            zeroifnull(F.max("gap")).alias("longest_gap"),
            date_add(
                max_by("rate_date", when(col("gap") > 0, longest_then_earliest)), 1
            ).alias("gap_start"),
        )
    )
    latest_date = series_stats.agg(F.max("last_date")).scalar()
    return series_stats.withColumn("days_behind", datediff(latest_date, "last_date"))


@job
def stale_rate_audit(
    spark: SparkSession, input_dir: str, min_days: int = 4
) -> DataFrame:
    """Find runs of quoted days during which a source's USD and EUR rates were both unchanged.

    A currency peg fixes only one of the two, so if both are constant for longer than a weekend, the page was
    stale or its date selector had no effect. Only days with both rates are counted, but a change in
    either rate ends a run, even on a day when the other is missing.
    """
    landing = LandingZone(spark, input_dir)
    source_window = Window.partitionBy("source").orderBy("rate_date")
    last_known_rates = struct(
        *(last(rate, ignorenulls=True).over(source_window) for rate in RATE_COLUMNS)
    )
    unchanged_runs = (
        get_effective_rate_pairs(landing.quotes, landing.specs)
        .withColumn("in_force", last_known_rates)
        .withColumn("has_moved", col("in_force") != lag("in_force").over(source_window))
        .withColumn("stretch_no", count_if("has_moved").over(source_window))
        .dropna(subset=list(RATE_COLUMNS))
        .groupBy("source", "stretch_no")
        .agg(
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            count("*").alias("n_days"),
            *(F.max(rate).alias(rate) for rate in RATE_COLUMNS),
        )
    )
    return unchanged_runs.filter(col("n_days") >= min_days).drop("stretch_no")


@job
def monthly_average_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the monthly averages restated by late-arriving or corrected quotes after the monthly run.

    The run is assumed to include everything fetched by the end of the first day of the next month.
    """
    landing = LandingZone(spark, input_dir)
    is_on_time = col("fetched_at").cast("date") <= date_add(last_day("rate_date"), 1)
    daily_rates = (
        with_parsed_rate(filter_series_quotes(landing.quotes), landing.specs)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            latest_quote_agg(when(is_on_time, col("rate")))["rate"].alias("first"),
            latest_quote_agg(col("rate"))["rate"].alias("final"),
        )
    )
    monthly_stats = daily_rates.groupBy(
        *SERIES_KEYS, truncate_to_month("rate_date")
    ).agg(
        (count("final") - count("first")).cast("int").alias("n_added"),
        count_if(col("first") != col("final")).cast("int").alias("n_changed"),
        avg("first").alias("first_avg"),
        avg("final").alias("final_avg"),
    )
    return monthly_stats.filter(col("n_added") + col("n_changed") > 0)


@job
def approx_frequent_bad_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent unparseable rate strings, to distinguish placeholders from one-off typos.

    Each task emits one small frequent-items sketch, regardless of the number of distinct typos.
    """
    landing = LandingZone(spark, input_dir)
    raw_quotes = landing.quotes.filter(col("rate_text").isNotNull()).select(
        "quote_id", "source", "rate_text"
    )
    unparseable = with_parsed_rate(
        repartition_small_input(raw_quotes, "quote_id"), landing.specs
    ).filter(col("rate").isNull())
    bad_texts = unparseable.select(
        "quote_id", trim_whitespace("rate_text").alias("bad_text")
    ).distinct()
    top_k = call_function(
        "approx_top_k",
        col("bad_text"),
        lit(int(1 / FREQUENT_SHARE_THRESHOLD)),
        lit(MAX_TRACKED_TEXTS),
    )
    summary = bad_texts.agg(top_k.alias("frequent"), count("*").alias("n_bad"))
    estimated_counts = summary.select(
        inline("frequent").alias("bad_text", "n_estimate"), "n_bad"
    )
    return estimated_counts.filter(
        col("n_estimate") >= col("n_bad") * FREQUENT_SHARE_THRESHOLD
    )
