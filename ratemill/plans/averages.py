"""Jobs that compute monthly, quarterly and yearly averages of the archived series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from ratemill.functions.dates import month_index, truncate_to_month
from ratemill.functions.expressions import let
from ratemill.functions.numbers import array_mean, array_sum
from ratemill.jobs import job
from ratemill.operators.filling import forward_fill_days
from ratemill.operators.grids import YEAR_TABLE_COLUMNS, YEAR_TABLE_ROWS
from ratemill.operators.ordering import top_n_per_group
from ratemill.operators.quotes import get_effective_rate_pairs, get_effective_rates
from ratemill.sources.landing import LandingZone
from ratemill.vocabulary import RATE_COLUMNS, SERIES_KEYS, SOURCE_MONTH_KEYS

PERIOD_KINDS = ("month", "quarter", "year")


def _load_effective_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    landing = LandingZone(spark, input_dir)
    return get_effective_rates(landing.quotes, landing.specs)


@job
def monthly_average_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' monthly average with its month-over-month and year-over-year ratios."""
    monthly_averages = (
        _load_effective_rates(spark, input_dir)
        .groupBy(*SERIES_KEYS, truncate_to_month("rate_date"))
        .agg(count("*").alias("n_days"), avg("rate").alias("avg_rate"))
        .withColumn("month_no", month_index("month_start"))
    )

    def compute_ratio(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy(*SERIES_KEYS)
            .orderBy("month_no")
            .rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("avg_rate", F.max("avg_rate").over(lag_window))

    return monthly_averages.withColumns(
        {"month_ratio": compute_ratio(1), "year_ratio": compute_ratio(12)}
    ).drop("month_no")


@job
def calendar_vs_quote_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each month's average over calendar days with its average over quoted days.

    Forward-filled reports use the former and unfilled reports the latter, so this measures the error from mixing them.
    """
    filled = forward_fill_days(_load_effective_rates(spark, input_dir), SERIES_KEYS)
    quoted_rate = when(col("rate_date") == col("quote_date"), col("rate"))
    return filled.groupBy(*SERIES_KEYS, truncate_to_month("rate_date")).agg(
        count("*").cast("int").alias("n_calendar_days"),
        avg("rate").alias("calendar_mean"),
        count(quoted_rate).cast("int").alias("n_quote_days"),
        avg(quoted_rate).alias("quote_mean"),
        try_divide(avg("rate"), avg(quoted_rate)).alias("mean_ratio"),
    )


@job
def month_end_last_twelve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the twelve-month table of month-end and average rates from daily quotes, since few sources publish it.

    Only months with both currencies are included. `recency` is 1 for the latest month.
    """
    landing = LandingZone(spark, input_dir)
    rate_aggs = []
    for rate, code in RATE_COLUMNS.items():
        month_end_rate = max_by(rate, when(col(rate).isNotNull(), col("rate_date")))
        rate_aggs += [
            month_end_rate.alias(f"{code.lower()}_end"),
            avg(rate).alias(f"{code.lower()}_average"),
        ]
    monthly_stats = (
        get_effective_rate_pairs(landing.quotes, landing.specs)
        .groupBy("source", truncate_to_month("rate_date"))
        .agg(*rate_aggs)
    )
    complete_months = monthly_stats.dropna(subset=["usd_end", "eur_end"])
    latest_months = top_n_per_group(
        complete_months, ["source"], [desc("month_start")], YEAR_TABLE_ROWS
    )
    return latest_months.select(
        *SOURCE_MONTH_KEYS, col("rank").alias("recency"), *YEAR_TABLE_COLUMNS
    )


@job
def period_rate_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each series' open, high, low, close (OHLC) and average rate per month, quarter and year.

    Longer periods are rolled up from monthly sums and counts, so every day is weighted equally.
    """
    monthly_stats = (
        _load_effective_rates(spark, input_dir)
        .groupBy(*SERIES_KEYS, truncate_to_month("rate_date"))
        .agg(
            count("*").alias("n_days"),
            min_by("rate", "rate_date").alias("open_rate"),
            max_by("rate", "rate_date").alias("close_rate"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            F.sum("rate").alias("total"),
        )
    )
    period_starts = array(*(trunc("month_start", kind) for kind in PERIOD_KINDS))
    periods = explode(map_from_arrays(lit(list(PERIOD_KINDS)), period_starts)).alias(
        "period_kind", "period_start"
    )
    return (
        monthly_stats.select("*", periods)
        .groupBy(*SERIES_KEYS, "period_kind", "period_start")
        .agg(
            F.sum("n_days").alias("n_days"),
            min_by("open_rate", "month_start").alias("open_rate"),
            max_by("close_rate", "month_start").alias("close_rate"),
            F.min("low_rate").alias("low_rate"),
            F.max("high_rate").alias("high_rate"),
            (F.sum("total") / F.sum("n_days")).alias("avg_rate"),
        )
    )


@job
def robust_monthly_average(
    spark: SparkSession, input_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute monthly averages that are robust to outliers such as zeros or missing decimal separators.

    Sigma clipping removes rates more than `deviations` standard deviations from the mean, iterating until
    convergence. A month has at most 31 rates, so all iterations run on an array within a single row.
    """
    monthly_rates = (
        _load_effective_rates(spark, input_dir)
        .groupBy(*SERIES_KEYS, truncate_to_month("rate_date"))
        .agg(sort_array(collect_list("rate")).alias("rates"))
        .withColumn("clipped", _sigma_clip(col("rates"), deviations))
    )
    return monthly_rates.select(
        *SERIES_KEYS,
        "month_start",
        size("rates").alias("n_days"),
        array_mean("rates").alias("plain_avg"),
        size("clipped.kept").alias("n_kept"),
        array_mean("clipped.kept").alias("robust_avg"),
        col("clipped.removals").alias("n_rounds"),
    )


def _sigma_clip(rates: Column, deviations: float) -> Column:
    """Sigma-clip `rates`, returning the inliers (`kept`) and the number of iterations that removed outliers (`removals`)."""

    def build_state(inliers: Column, n_rounds: Column, has_converged: Column) -> Column:
        return struct(
            inliers.alias("kept"),
            n_rounds.alias("removals"),
            has_converged.alias("is_settled"),
        )

    def remove_outliers(values: Column, mean: Column) -> Column:
        sum_of_squares = array_sum(
            transform(values, lambda rate: (rate - mean) * (rate - mean))
        )
        threshold = deviations * sqrt(sum_of_squares / (size(values) - 1))
        return let(
            threshold,
            lambda max_distance: F.filter(
                values, lambda rate: F.abs(rate - mean) <= max_distance
            ),
        )

    def clip_once(acc: Column, _: Column) -> Column:
        inliers = acc["kept"]

        def update_state(remaining: Column) -> Column:
            has_removed = size(remaining) < size(inliers)
            return build_state(
                remaining, acc["removals"] + has_removed.cast("int"), ~has_removed
            )

        has_converged = acc["is_settled"] | array_min(inliers).eqNullSafe(
            array_max(inliers)
        )
        return when(has_converged, acc).otherwise(
            let(
                let(array_mean(inliers), lambda mean: remove_outliers(inliers, mean)),
                update_state,
            )
        )

    # Every iteration except the last removes at least one rate, so one iteration per rate guarantees convergence.
    return aggregate(rates, build_state(rates, lit(0), lit(False)), clip_once)
