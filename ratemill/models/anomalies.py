"""Distinguish scraping and publishing errors from real market moves.

A real move persists, so the rate is consistent with the following days, and it also appears in the source's other
currency. An error is inconsistent with both the preceding and the following days. If it repeats for several days,
the whole run deviates from a baseline that the series then reverts to.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exp,
    greatest,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    log,
    rint,
    row_number,
    sqrt,
    struct,
    when,
)

from ratemill.functions.expressions import value_for_currency
from ratemill.functions.numbers import median_of_three
from ratemill.jobs import job
from ratemill.operators.ordering import whole
from ratemill.operators.quotes import (
    USABLE,
    latest_quote_agg,
    latest_per_day,
    with_verdict,
)
from ratemill.operators.skew import (
    build_skew_condition,
    skew_aware_join,
    repartition_small_input,
    estimate_num_partitions,
)
from ratemill.sources.landing import LandingZone
from ratemill.vocabulary import EUR, SERIES_KEYS, SERIES_DAY_KEYS, SOURCE_DAY_KEYS, USD
from ratemill.workspace import stage

# A series' usual move is the mean of its absolute daily log changes, each capped at the maximum. The minimum
# prevents a change in the last published digit of a pegged series from being flagged as an anomaly.
MAX_USUAL_MOVE = 0.05
MIN_USUAL_MOVE = 0.002

# Deviation from neighbouring days, in multiples of the usual move, at which a quote scores 0.5.
SCORE_MIDPOINT = 10.0

# How close a deviation must be to a power of ten, in log10 units, to count as a misplaced decimal separator.
DECIMAL_SHIFT_TOLERANCE = 0.05

# Number of runs searched on each side for a run's baseline, since adjacent runs can be errors too.
RUN_SEARCH_RADIUS = 3

# Days without a positive rate get their own window partition, so they are never used as neighbours.
_PARTITION_KEYS = (*SERIES_KEYS, "has_level")


def compute_neighbourhoods(rates: DataFrame) -> DataFrame:
    """Compute the `earlier` and `later` baseline log levels and the series' `usual_move` for each day of a series.

    Baselines come from the adjacent days, or from the surrounding runs if the series reverts after the day's run.
    `is_shared` is true if the run started with a jump that also occurred in the source's other currency.
    Days without a positive `rate` get null baselines. Other columns are preserved, and input that is already
    partitioned by source is not shuffled.
    """
    series_window = Window.partitionBy(*_PARTITION_KEYS).orderBy("rate_date")
    level = col("level")
    passthrough_cols = rates.drop(*SERIES_KEYS, "rate").columns
    daily = rates.withColumn("level", log("rate")).withColumn(
        "has_level", level.isNotNull()
    )
    daily = daily.select(
        *_PARTITION_KEYS,
        *passthrough_cols,
        "level",
        median_of_three(*(lag(level, n).over(series_window) for n in (1, 2, 3))).alias(
            "earlier"
        ),
        median_of_three(*(lead(level, n).over(series_window) for n in (1, 2, 3))).alias(
            "later"
        ),
        (level - lag(level).over(series_window)).alias("move"),
        row_number().over(series_window).alias("day_no"),
    )
    capped_move = when(F.abs("move") > MAX_USUAL_MOVE, MAX_USUAL_MOVE).otherwise(
        F.abs("move")
    )
    daily = daily.withColumn(
        "usual_move",
        greatest(avg(capped_move).over(whole(series_window)), lit(MIN_USUAL_MOVE)),
    )
    daily = daily.withColumn(
        "run_no",
        count_if(F.abs("move") >= SCORE_MIDPOINT * col("usual_move")).over(
            series_window
        ),
    )
    usd_move, eur_move = (
        F.max(value_for_currency(code, "move")).over(
            Window.partitionBy(*SOURCE_DAY_KEYS)
        )
        for code in (USD, EUR)
    )
    daily = daily.withColumn(
        "other_move", when(col("currency") == USD, eur_move).otherwise(usd_move)
    )
    runs = _segment_runs(daily, struct(*passthrough_cols, "earlier", "later"))
    return runs.select("*", inline_outer("days")).select(
        *SERIES_KEYS,
        *passthrough_cols,
        coalesce("around.earlier", "earlier").alias("earlier"),
        coalesce("around.later", "later").alias("later"),
        "usual_move",
        "is_shared",
    )


def _segment_runs(daily: DataFrame, day_struct: Column) -> DataFrame:
    """Split each series at its jumps into runs of `days`. If the series reverts after a run, `around` has its baselines."""
    runs = daily.groupBy(*_PARTITION_KEYS, "run_no", "usual_move").agg(
        F.min(struct("day_no", "level", "move", "other_move")).alias("first"),
        F.max(struct("day_no", "level")).alias("last"),
        collect_list(day_struct).alias("days"),
    )
    run_window = Window.partitionBy(*_PARTITION_KEYS).orderBy("run_no")
    offsets = range(1, RUN_SEARCH_RADIUS + 1)
    endpoints = struct("first", "last")
    runs = runs.withColumns(
        {f"before_{n}": lag(endpoints, n).over(run_window) for n in offsets}
    )
    runs = runs.withColumns(
        {f"after_{n}": lead(endpoints, n).over(run_window) for n in offsets}
    )

    def build_baseline_candidate(before: Column, after: Column) -> Column:
        """Return baselines if `after` reverts to the level of `before`, weighted by their total days minus the gap."""
        gap = after.first.day_no - before.last.day_no - 1
        earlier = before.last.level
        later = after.first.level
        max_drift = col("usual_move") * greatest(lit(SCORE_MIDPOINT), 3 * sqrt(gap))
        is_outlier = (
            least(F.abs(col("first.level") - earlier), F.abs(col("last.level") - later))
            >= max_drift
        )
        weight = (after.last.day_no - before.first.day_no + 1 - 2 * gap).alias("weight")
        # A short run between errors has only erroneous neighbours, so it also uses these baselines.
        is_short = col("last.day_no") - col("first.day_no") < 3
        levels = when(
            is_outlier | is_short,
            struct(earlier.alias("earlier"), later.alias("later")),
        ).alias("levels")
        return when(F.abs(later - earlier) < max_drift, struct(weight, levels))

    best_candidate = greatest(
        *(
            build_baseline_candidate(col(f"before_{m}"), col(f"after_{n}"))
            for m in offsets
            for n in offsets
        )
    )
    is_shared = (
        F.abs(col("first.other_move") - col("first.move")) < F.abs("first.move") / 4
    )
    return runs.withColumn("best", best_candidate).select(
        *SERIES_KEYS,
        "usual_move",
        "days",
        when(col("best.weight") > 0, col("best.levels")).alias("around"),
        is_shared.alias("is_shared"),
    )


def _join_neighbourhoods(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Return deduplicated quotes with their `rate`, their `verdict` and the neighbourhood columns for their day.

    Quotes are shuffled once by source and then nested in their day's row. Skewed sources have too many quotes to
    nest, so they are aggregated to daily rates first and the results are joined back to the quotes.
    """
    validated = with_verdict(repartition_small_input(quotes, "source"), specs).drop(
        "rate_text"
    )
    is_skewed = build_skew_condition(quotes, ["source"])
    num_partitions = estimate_num_partitions(quotes)
    unskewed_quotes = (
        validated if is_skewed is None else validated.filter(~is_skewed)
    ).repartition(num_partitions, "source")
    daily = unskewed_quotes.groupBy(*SERIES_DAY_KEYS).agg(
        latest_quote_agg(when(col("verdict") == USABLE, col("rate")))["rate"].alias(
            "rate"
        ),
        collect_set(struct("quote_id", "fetched_at", "rate", "verdict")).alias(
            "quotes"
        ),
    )
    unskewed_result = (
        compute_neighbourhoods(daily).select("*", inline_outer("quotes")).drop("quotes")
    )
    if is_skewed is None:
        return unskewed_result
    skewed_quotes = stage(
        validated.filter(is_skewed).repartition(num_partitions, "quote_id").distinct()
    )
    rates = latest_per_day(skewed_quotes.filter(col("verdict") == USABLE)).select(
        *SERIES_DAY_KEYS, "rate"
    )
    neighbourhoods = stage(
        compute_neighbourhoods(
            rates.repartition(estimate_num_partitions(skewed_quotes), "source")
        )
    )
    return unskewed_result.unionByName(
        skew_aware_join(
            skewed_quotes, neighbourhoods, SERIES_DAY_KEYS, ["quote_id"], "left"
        )
    )


@job
def quote_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each quote an anomaly score from 0 to 1 and classify its likely `kind`.

    Unusable quotes score 1 with their verdict as the kind; `not_positive` rates also score 1. Other quotes are a
    `decimal_shift` or `spike` if they score at least 0.5, otherwise a `level_change` or `plausible`. A jump that
    also occurs in the other currency is a `market_move` and scores 0, unless it looks like a decimal shift.
    Quotes from unknown sources and those with `no_neighbours` cannot be assessed and get a null score.
    """
    landing = LandingZone(spark, input_dir)

    def compute_deviation(baseline_col: str) -> Column:
        return F.abs(log("rate") - col(baseline_col)) / col("usual_move")

    def is_decimal_shift_from(baseline_col: str) -> Column:
        log10_diff = F.abs(log("rate") - col(baseline_col)) / math.log(10)
        return (log10_diff > 0.5) & (
            F.abs(log10_diff - rint(log10_diff)) < DECIMAL_SHIFT_TOLERANCE
        )

    later_if_closer = when(
        compute_deviation("later") < compute_deviation("earlier"), col("later")
    )
    verdict = col("verdict")
    deviation = col("surprise")
    is_decimal_shift = is_decimal_shift_from("earlier") | is_decimal_shift_from("later")
    is_market_move = (
        (deviation >= SCORE_MIDPOINT)
        & col("is_shared")
        & ~is_decimal_shift.eqNullSafe(True)
    )
    kind = (
        when(verdict != USABLE, verdict)
        .when(col("rate") <= 0, "not_positive")
        .when(deviation.isNull(), "no_neighbours")
        .when(is_market_move, "market_move")
        .when(
            deviation >= SCORE_MIDPOINT,
            when(is_decimal_shift, "decimal_shift").otherwise("spike"),
        )
        .when(compute_deviation("earlier") >= SCORE_MIDPOINT, "level_change")
        .otherwise("plausible")
    )
    score = (
        when(verdict == "unknown_source", None)
        .when((verdict != USABLE) | (col("rate") <= 0), 1.0)
        .when(is_market_move, 0.0)
        .otherwise(deviation**2 / (deviation**2 + SCORE_MIDPOINT**2))
    )
    return (
        _join_neighbourhoods(landing.quotes, landing.specs)
        .withColumn("expected", coalesce(later_if_closer, "earlier", "later"))
        .withColumn("surprise", compute_deviation("expected"))
        .withColumns({"expected_rate": exp("expected"), "score": score, "kind": kind})
        .select("quote_id", *SERIES_DAY_KEYS, "rate", "expected_rate", "score", "kind")
    )
