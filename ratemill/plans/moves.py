"""Analyze rate changes between consecutive quoted days: volatility, quantiles and outlier filtering."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline_outer,
    lag,
    least,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sort_array,
    stddev_samp,
    struct,
    try_element_at,
    unix_date,
    when,
)

from ratemill.functions.dates import truncate_to_month
from ratemill.jobs import job
from ratemill.operators.quotes import get_positive_rates, with_ratio_to_previous
from ratemill.sources.landing import LandingZone
from ratemill.vocabulary import SERIES_KEYS, SERIES_DAY_KEYS

MOVE_PERCENTILES = (1, 5, 50, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


@job
def rolling_rate_volatility(
    spark: SparkSession, input_dir: str, window_days: int = 30
) -> DataFrame:
    """Compute each series' moving average and standard deviation of log returns over a window of calendar days."""
    landing = LandingZone(spark, input_dir)
    rates = get_positive_rates(landing.quotes, landing.specs).withColumn(
        "day_no", unix_date("rate_date")
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day_no")
    rolling_window = series_window.rangeBetween(1 - window_days, Window.currentRow)
    return rates.withColumn(
        "move", log(col("rate") / lag("rate").over(series_window))
    ).select(
        *SERIES_DAY_KEYS,
        avg("rate").over(rolling_window).alias("moving_avg"),
        count("move").over(rolling_window).cast("int").alias("n_moves"),
        stddev_samp("move").over(rolling_window).alias("volatility"),
    )


@job
def approx_move_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of day-over-day rate ratios per currency and month, across sources, for alert thresholds."""
    landing = LandingZone(spark, input_dir)
    ratios = with_ratio_to_previous(
        get_positive_rates(landing.quotes, landing.specs)
    ).filter(col("ratio").isNotNull())
    quantiles = percentile_approx(
        "ratio", [percent / 100 for percent in MOVE_PERCENTILES], QUANTILE_ACCURACY
    )
    monthly_stats = ratios.groupBy("currency", truncate_to_month("rate_date")).agg(
        count("*").alias("n_moves"),
        map_from_arrays(lit(list(MOVE_PERCENTILES)), quantiles).alias("quantiles"),
    )
    exploded = monthly_stats.select("*", explode("quantiles").alias("percent", "move"))
    return exploded.select("currency", "month_start", "percent", "n_moves", "move")


@job
def spike_filtered_rates(
    spark: SparkSession, input_dir: str, max_ratio: float = 1.2, max_rejected: int = 3
) -> DataFrame:
    """Replace outliers with the last accepted rate, while allowing real level shifts such as devaluations.

    A rate is rejected if it differs from the last accepted one by more than a factor of `max_ratio`. After
    `max_rejected` consecutive rejections, the next rate becomes the new baseline. Each decision depends on the
    earlier ones, so each series (at most one rate per day) is collected into an array and folded in date order.
    """
    landing = LandingZone(spark, input_dir)

    def build_state(
        baseline: Column, reject_streak: Column, rejected: Column
    ) -> Column:
        return struct(
            baseline.alias("trusted"),
            reject_streak.alias("in_a_row"),
            rejected.alias("rejected"),
        )

    def update_state(acc: Column, quote: Column) -> Column:
        rate = quote["rate"]
        baseline = acc["trusted"]
        reject_streak = acc["in_a_row"]
        rejected = acc["rejected"]
        is_accepted = (
            greatest(rate, baseline) / least(rate, baseline) <= max_ratio
        ) | (reject_streak >= max_rejected)
        updated_rejected = array_append(
            rejected, struct(quote["rate_date"].alias("day"), baseline.alias("trusted"))
        )
        return when(is_accepted, build_state(rate, lit(0), rejected)).otherwise(
            build_state(baseline, reject_streak + 1, updated_rejected)
        )

    initial_state = build_state(
        col("days")[0]["rate"],
        lit(0),
        array().cast("array<struct<day: date, trusted: double>>"),
    )
    replacements = aggregate(
        "days",
        initial_state,
        update_state,
        lambda acc: map_from_entries(acc["rejected"]),
    )
    replacement = try_element_at("replacements", col("rate_date"))
    return (
        get_positive_rates(landing.quotes, landing.specs)
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(struct("rate_date", "rate"))).alias("days"))
        .withColumn("replacements", replacements)
        .select(*SERIES_KEYS, inline_outer("days"), "replacements")
        .withColumns(
            {
                "accepted": replacement.isNull(),
                "clean_rate": coalesce(replacement, "rate"),
            }
        )
        .drop("replacements")
    )
