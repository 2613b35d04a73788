"""Impute a source's missing EUR rate from its USD rate and the rates published by other sources."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    lag,
    last,
    least,
    lit,
    log,
    signum,
    when,
)

from ratemill.functions.numbers import is_finite, median_of_three
from ratemill.jobs import job
from ratemill.models.linear import (
    fit_weights,
    inlier_or_zero,
    summarize_relative_errors,
    save_weights,
    load_correction,
)
from ratemill.operators.ordering import before, whole
from ratemill.operators.quotes import get_effective_rate_pairs
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store
from ratemill.vocabulary import RATE_COLUMNS, SOURCE_DAY_KEYS
from ratemill.workspace import stage

ESTIMATE_FEATURES = ("by_last_markup", "by_last_cross", "by_carrying")

# Log cross rates are rounded to this many decimals and clamped to this range before taking the market median.
# This bounds the number of distinct values per day, regardless of the number of sources.
MARKET_DECIMALS = 5
MARKET_RANGE = 3.0

# A larger jump in the log USD rate is treated as a misplaced decimal separator.
MISPRINT_JUMP_THRESHOLD = 1.5


def with_market_median(daily: DataFrame) -> DataFrame:
    """Add `market`: the leave-one-out lower median of the day's `log_cross`, excluding the row's own source.

    Excluding one value shifts the median by at most one rank, so two candidates per day cover every source.
    """
    log_cross = col("log_cross")
    binned_cross = F.round(
        signum(log_cross) * least(F.abs(log_cross), lit(MARKET_RANGE)), MARKET_DECIMALS
    )
    date_window = Window.partitionBy("rate_date").orderBy("view")
    counts = daily.groupBy("rate_date", binned_cross.alias("view")).count().dropna()
    ranked = counts.withColumns(
        {
            "rank": F.sum("count").over(date_window),
            "n": F.sum("count").over(whole(date_window)),
        }
    )
    middle_rank = floor(col("n") / 2)
    median_bounds = ranked.groupBy("rate_date", "n").agg(
        F.min(when(col("rank") >= middle_rank, col("view"))).alias("lower"),
        F.min(when(col("rank") > middle_rank, col("view"))).alias("upper"),
    )
    use_upper = coalesce(binned_cross <= col("lower"), col("n") % 2 == 1)
    has_other_sources = binned_cross.isNull() | (col("n") > 1)
    market = when(
        has_other_sources, when(use_upper, col("upper")).otherwise(col("lower"))
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of sources.
    return daily.join(broadcast(median_bounds), "rate_date", "left").select(
        *daily.columns, market.alias("market")
    )


def with_history(daily: DataFrame) -> DataFrame:
    """Add lag features per source: `last_*` (previous non-null value) and `usual_*` (median of the prior three rows)."""
    source_window = Window.partitionBy("source").orderBy("rate_date")
    values = {
        "eur": col("eur_rate"),
        "usd": log("usd_rate"),
        "cross": col("log_cross"),
        "markup": col("log_cross") - col("market"),
    }
    last_values = {
        f"last_{name}": last(value, ignorenulls=True).over(before(source_window))
        for name, value in values.items()
    }
    rolling_medians = {
        f"usual_{name}": median_of_three(
            *(lag(value, offset).over(source_window) for offset in (1, 2, 3))
        )
        for name, value in values.items()
    }
    return daily.withColumns(last_values | rolling_medians)


def build_estimate_examples(rate_pairs: DataFrame) -> DataFrame:
    """Build one example per source and day with a USD rate and an earlier EUR rate, without leaking the target.

    `guess` is the initial estimate: log(USD rate * market cross rate * the source's usual markup). If the market
    cross rate is missing or far from the source's usual cross rate, the latter is used instead. Each feature
    is the difference between an alternative estimate and `guess`.
    """
    positive_rates = rate_pairs.withColumns(
        {rate_col: when(col(rate_col) > 0, col(rate_col)) for rate_col in RATE_COLUMNS}
    )
    daily = with_history(
        with_market_median(
            stage(positive_rates).withColumn(
                "log_cross", log("eur_rate") - log("usd_rate")
            )
        )
    )

    is_decimal_shift = (
        F.abs(log("usd_rate") - col("usual_usd")) > MISPRINT_JUMP_THRESHOLD
    )
    log_usd = when(is_decimal_shift, col("usual_usd")).otherwise(log("usd_rate"))
    market = col("market")
    source_cross = coalesce("usual_cross", "last_cross", market)
    estimated_cross = source_cross + inlier_or_zero(
        market + coalesce("usual_markup", "last_markup") - source_cross
    )
    alternatives = [
        log_usd + market + col("last_markup"),
        log_usd + col("last_cross"),
        log("last_eur"),
    ]
    features = (
        inlier_or_zero(estimate - col("guess")).alias(name)
        for name, estimate in zip(ESTIMATE_FEATURES, alternatives)
    )
    return (
        daily.dropna(subset=["usd_rate", "last_eur"])
        .withColumn("guess", coalesce(log_usd + estimated_cross, log("last_eur")))
        .select(*SOURCE_DAY_KEYS, "eur_rate", "last_eur", "guess", *features)
        .withColumnsRenamed({"eur_rate": "actual_eur", "last_eur": "carried_eur"})
    )


@job
def missing_eur_estimate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = dt.date(2025, 4, 1),
) -> DataFrame:
    """Train a model to impute missing EUR rates better than forward fill, and score the days from `test_from` onwards.

    Saves the model, plus error metrics for it and the forward-fill baseline, measured on days with a known EUR rate.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    examples = stage(
        build_estimate_examples(get_effective_rate_pairs(landing.quotes, landing.specs))
    )
    is_train = col("rate_date") < test_from
    weights = fit_weights(
        examples.filter(is_train), ESTIMATE_FEATURES, log("actual_eur") - col("guess")
    )
    save_weights(store, "eur_model", weights)

    corrected = exp(col("guess") + inlier_or_zero(load_correction(store, "eur_model")))
    estimated = when(is_finite(corrected) & (corrected > 0), corrected).otherwise(
        col("carried_eur")
    )
    scored = (
        examples.filter(~is_train)
        .withColumn("estimated_eur", estimated)
        .drop("guess", *ESTIMATE_FEATURES)
    )
    store.save(
        "eur_errors",
        summarize_relative_errors(
            scored, "actual_eur", model="estimated_eur", baseline="carried_eur"
        ),
    )
    return scored
