"""Compute exact medians across all sources without shuffling a whole day's values into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    percentile_approx,
    when,
)

from ratemill.operators.ordering import up_to

# The sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY, so this margin is conservative.
PERCENTILE_ACCURACY = 10_000
PERCENTILE_MARGIN = 5 / PERCENTILE_ACCURACY


def with_daily_median(df: DataFrame, value_col: str) -> DataFrame:
    """Add the exact `median` of `value_col` for each row's `rate_date`, and that day's row count as `n_rows`.

    A quantile sketch gives bounds on each day's median. Values below the lower bound are only counted, and only
    the distinct values within the bounds, about a thousandth of the day's, are sorted. `df` is scanned three times.
    The daily aggregates have at most one row per calendar day, so they are broadcast.
    """
    value = col(value_col)
    bounds = percentile_approx(
        value, [0.5 - PERCENTILE_MARGIN, 0.5 + PERCENTILE_MARGIN], PERCENTILE_ACCURACY
    )
    daily_stats = df.groupBy("rate_date").agg(
        count("*").alias("n_rows"), bounds.alias("bracket")
    )
    value_counts = (
        df.join(broadcast(daily_stats), "rate_date")
        .filter(value <= col("bracket")[1])
        .groupBy(
            "rate_date",
            "n_rows",
            when(value >= col("bracket")[0], value).alias("candidate"),
        )
        .count()
    )
    window = Window.partitionBy("rate_date").orderBy(asc_nulls_first("candidate"))
    ranked = value_counts.withColumn("rank", F.sum("count").over(up_to(window)))

    lower = F.min(when(col("rank") * 2 >= col("n_rows"), col("candidate")))
    upper = F.min(when(col("rank") * 2 > col("n_rows"), col("candidate")))
    medians = ranked.groupBy("rate_date", "n_rows").agg(
        (lower / 2 + upper / 2).alias("median")
    )
    return df.join(broadcast(medians), "rate_date")
