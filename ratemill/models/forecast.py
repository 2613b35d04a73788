"""One-month-ahead forecasts, from per-series trends or a global model trained on all series."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    lag,
    last_day,
    lead,
    log,
    months_between,
    regr_slope,
    reverse,
    sort_array,
    struct,
)

from ratemill.functions.dates import month_index, truncate_to_month
from ratemill.functions.numbers import array_mean, array_median, finite_or_null
from ratemill.jobs import job
from ratemill.models.linear import (
    fit_weights,
    inlier_or_zero,
    summarize_relative_errors,
    save_weights,
    load_correction,
)
from ratemill.operators.ordering import up_to
from ratemill.operators.quotes import get_positive_rates
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store
from ratemill.vocabulary import SERIES_KEYS
from ratemill.workspace import stage

FORECAST_FEATURES = ("last_step", "momentum", "drift")


def _monthly_rates(landing: LandingZone) -> DataFrame:
    """Return one row per series and month, with its positive effective `rates` sorted by date."""
    by_month = (
        get_positive_rates(landing.quotes, landing.specs)
        .repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, truncate_to_month("rate_date"))
    )
    return by_month.agg(
        sort_array(collect_list(struct("rate_date", "rate")))["rate"].alias("rates")
    )


@job
def rate_trend_fit(
    spark: SparkSession, input_dir: str, min_months: int = 3
) -> DataFrame:
    """Fit a constant monthly depreciation rate to each series and project it one month ahead.

    The regression uses the log of the monthly medians, which are robust to isolated bad values.
    """
    points = _monthly_rates(LandingZone(spark, input_dir)).select(
        *SERIES_KEYS,
        "month_start",
        month_index("month_start").alias("x"),
        log(array_median("rates")).alias("y"),
    )
    slope = regr_slope("y", "x")
    trends = points.groupBy(*SERIES_KEYS).agg(
        count("*").cast("int").alias("n_months"),
        exp(slope).alias("monthly_factor"),
        add_months(F.max("month_start"), 1).alias("next_month"),
        exp(avg("y") + slope * (F.max("x") + 1 - avg("x"))).alias("projected_rate"),
    )
    return trends.filter(col("n_months") >= min_months)


def build_forecast_examples(months: DataFrame) -> DataFrame:
    """Build one example per series and month whose previous month has rates. Features use only earlier rates.

    `close` is the previous month's closing rate, robust to a bad value on its last day. The features are its
    `last_step`, its `momentum` relative to that month's median, and the series' mean monthly `drift` to date.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    monthly_stats = months.select(
        *SERIES_KEYS,
        "month_start",
        array_mean("rates").alias("average"),
        array_median("rates").alias("median"),
        array_median(F.slice(reverse("rates"), 1, 3)).alias("close"),
        element_at("rates", -1).alias("last"),
    )
    months_elapsed = months_between(
        "month_start", lag("month_start").over(series_window)
    )
    monthly_log_change = (
        log("median") - log(lag("median").over(series_window))
    ) / months_elapsed
    with_features = monthly_stats.withColumn(
        "step", inlier_or_zero(monthly_log_change)
    ).select(
        *SERIES_KEYS,
        add_months("month_start", 1).alias("next_month"),
        lead("month_start").over(series_window).alias("next_quoted"),
        lead("average").over(series_window).alias("actual_avg"),
        col("average").alias("previous_avg"),
        "close",
        inlier_or_zero(log("last") - log("close")).alias("last_step"),
        inlier_or_zero(log("close") - log("median")).alias("momentum"),
        avg("step").over(up_to(series_window)).alias("drift"),
    )
    examples = with_features.filter(col("next_month") == col("next_quoted"))
    return examples.drop("next_quoted").withColumnRenamed("next_month", "month_start")


@job
def monthly_average_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = dt.date(2025, 4, 1),
) -> DataFrame:
    """Train on all series to forecast the next month's average rate, and backtest from `test_from` onwards.

    Saves the model and its error metrics, alongside those of a naive baseline that repeats the previous average.
    """
    store = Store.open(spark, output_dir)
    examples = stage(
        build_forecast_examples(_monthly_rates(LandingZone(spark, input_dir)))
    )
    is_train = last_day("month_start") < test_from
    weights = fit_weights(
        examples.filter(is_train), FORECAST_FEATURES, log("actual_avg") - log("close")
    )
    save_weights(store, "forecast_model", weights)

    corrected = col("close") * exp(
        inlier_or_zero(load_correction(store, "forecast_model"))
    )
    predicted = coalesce(finite_or_null(corrected), "close").alias("predicted_avg")
    scored = examples.filter(~is_train).select(
        *SERIES_KEYS, "month_start", "actual_avg", "previous_avg", predicted
    )
    store.save(
        "forecast_errors",
        summarize_relative_errors(
            scored, "actual_avg", model="predicted_avg", baseline="previous_avg"
        ),
    )
    return scored
