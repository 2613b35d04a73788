"""Small linear corrections to a log rate: fitted in one aggregation, stored as a table, applied as an expression."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when, zeroifnull

from ratemill.sources.store import Store

# Larger log changes are data errors or one-off devaluations, and are not representative of normal days.
OUTLIER_THRESHOLD = 0.15

# L2 regularisation keeps a weight at zero when the training data has no signal for it.
RIDGE_PENALTY = 1e-3


def inlier_or_zero(log_change: Column) -> Column:
    """Return the log change, or zero if it is null or an outlier."""
    return when(F.abs(log_change) <= OUTLIER_THRESHOLD, log_change).otherwise(0.0)


def fit_weights(
    examples: DataFrame, features: Sequence[str], target: Column
) -> dict[str, float]:
    """Fit ridge regression weights without an intercept, excluding examples whose `target` is an outlier."""
    inliers = examples.withColumn("_target", target).filter(
        F.abs("_target") <= OUTLIER_THRESHOLD
    )
    product_sums = (
        zeroifnull(F.sum(col(a) * col(b)))
        for a in features
        for b in (*features, "_target")
    )
    moments = np.reshape(inliers.agg(*product_sums).first(), (len(features), -1))
    weights = np.linalg.solve(
        moments[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), moments[:, -1]
    )
    return dict(zip(features, weights.tolist()))


def save_weights(store: Store, name: str, weights: Mapping[str, float]) -> None:
    """Save the weights as a single-row table."""
    one_row = store.root.spark.range(1, numPartitions=1)
    store.save(
        name,
        one_row.select(
            *(lit(weight).alias(feature) for feature, weight in weights.items())
        ),
    )


def load_correction(store: Store, name: str) -> Column:
    """Load the saved weights and return an expression for the weighted sum of a row's features."""
    weights = store.load(name).first().asDict()
    return sum(col(feature) * weight for feature, weight in weights.items())


def summarize_relative_errors(
    scored: DataFrame, actual_col: str, **prediction_cols: str
) -> DataFrame:
    """Compute the median and 90th percentile of the relative error for each named predictor."""
    errors = scored.filter(col(actual_col).isNotNull()).select(
        *(
            F.abs(col(prediction_col) / col(actual_col) - 1).alias(name)
            for name, prediction_col in prediction_cols.items()
        )
    )
    quantiles = percentile_approx("error", [0.5, 0.9])
    by_predictor = errors.unpivot(
        [], list(prediction_cols), "predictor", "error"
    ).groupBy("predictor")
    return by_predictor.agg(
        count("*").alias("n_rows"),
        quantiles[0].alias("median_error"),
        quantiles[1].alias("p90_error"),
    )
