"""Separate each source's persistent EUR/USD bias from daily market movements.

The model is `ln(cross rate) = source effect + day effect`. Given the day effects, a source's effect is its mean
residual. This reduces to a linear system with one unknown per calendar day, regardless of the number of sources.
It is solved with the conjugate gradient method, where each iteration is one aggregation over the sources.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    from_json,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from ratemill.functions.numbers import array_mean, is_finite
from ratemill.jobs import job
from ratemill.operators.components import connected_components
from ratemill.operators.medians import with_daily_median
from ratemill.operators.quotes import compute_cross_rates
from ratemill.sources.landing import LandingZone
from ratemill.workspace import run_concurrently, stage

# Cross rates outside these multiples of the daily median are treated as data errors rather than bias.
INLIER_RANGE = (0.9, 1.1)

# The solver stops once every day's mean residual is within this tolerance.
TOLERANCE = 1e-12

# Exact arithmetic needs at most one iteration per day. Sources that overlap well need about eight in total.
MAX_ITERATIONS_PER_DAY = 10


@job
def cross_rate_source_bias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each source's EUR/USD bias factor relative to the market, allowing for different date coverage.

    Only sources that are connected through shared days can be compared. Within each connected component,
    the factors have a geometric mean of 1.
    """
    landing = LandingZone(spark, input_dir)
    panel = stage(
        _build_panel(
            with_daily_median(
                stage(compute_cross_rates(landing.quotes, landing.specs)), "cross_rate"
            )
        )
    )
    mean_day_effect, day_components = run_concurrently(
        spark, partial(_solve_day_effects, panel), partial(_find_connected_days, panel)
    )

    # Both tables that are broadcast here have at most one row per calendar day.
    first_day = col("days")[0]
    effects = panel.join(
        broadcast(day_components), first_day == col("node"), "left"
    ).select(
        "source",
        size("days").cast("long").alias("n_days"),
        (array_mean("logs") - mean_day_effect).alias("term"),
        coalesce("root", first_day).alias("day_set"),
    )
    centred = effects.join(
        broadcast(effects.groupBy("day_set").agg(avg("term").alias("mean_term"))),
        "day_set",
    )
    return centred.select(
        "source", "n_days", exp(col("term") - col("mean_term")).alias("bias_factor")
    )


def _build_panel(cross_rates: DataFrame) -> DataFrame:
    """Drop outliers and return one row per source with its sorted `days` and their log cross rates (`logs`)."""
    is_inlier = col("cross_rate").between(
        *(col("median") * bound for bound in INLIER_RANGE)
    )
    inliers = cross_rates.filter(is_inlier & is_finite(log("cross_rate")))
    observation = struct(
        unix_date("rate_date").alias("day"), log("cross_rate").alias("log")
    )
    observations = sort_array(collect_list(observation))
    return inliers.groupBy("source").agg(
        observations["day"].alias("days"), observations["log"].alias("logs")
    )


def _find_connected_days(panel: DataFrame) -> DataFrame:
    """Find connected components of days. Linking each source's consecutive days is enough to connect overlapping sources."""
    n_edges = size("days") - 1
    edges = arrays_zip(
        F.slice("days", 1, n_edges).alias("day"),
        F.slice("days", 2, n_edges).alias("next_day"),
    )
    return connected_components(panel.select(inline(edges)))


def _solve_day_effects(panel: DataFrame) -> Column:
    """Solve for the day effects and return an expression for their mean over a source's `days`."""
    observations = panel.withColumn("mean_log", array_mean("logs")).select(
        "mean_log", inline(arrays_zip("days", "logs"))
    )
    daily_stats = observations.groupBy("days").agg(
        count("*"), F.sum(col("logs") - col("mean_log"))
    )
    days, n_sources, demeaned_sums = (
        np.array(sorted(daily_stats.collect())).reshape(-1, 3).T
    )
    first_day = int(min(days, default=0))
    day_offsets = days.astype(int) - first_day

    def build_mean_effect_expr(effects: np.ndarray) -> Column:
        effects_by_offset = from_json(
            lit(json.dumps(np.bincount(day_offsets, effects).tolist())), "array<double>"
        )
        return array_mean(
            transform("days", lambda day: effects_by_offset[day - first_day])
        )

    def matvec(effects: np.ndarray) -> np.ndarray:
        means = panel.withColumn("mean", build_mean_effect_expr(effects)).select(
            explode("days").alias("day"), "mean"
        )
        return (
            n_sources * effects
            - np.array(sorted(means.groupBy("day").sum("mean").collect()))[:, 1]
        )

    return build_mean_effect_expr(
        _conjugate_gradients(matvec, demeaned_sums, n_sources)
    )


def _conjugate_gradients(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a consistent, positive semi-definite system using matrix-vector products and a `diagonal` preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = residual / diagonal
    for _ in range(1 + MAX_ITERATIONS_PER_DAY * len(rhs)):
        if np.abs(preconditioned).max(initial=0) <= TOLERANCE:
            return solution
        product = matvec(direction)
        rho = residual @ preconditioned
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = residual / diagonal
        direction = preconditioned + (residual @ preconditioned) / rho * direction
    raise ArithmeticError("The day terms did not converge.")
