"""Repartitioning and join helpers that balance task sizes for small inputs and heavily skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

from ratemill import settings

# Only the largest groups get skew handling. Each remaining group holds less than 1/10,000 of the rows.
MAX_SKEWED_GROUPS = 10_000
MAX_SPLITS_PER_GROUP = 10_000

# Groups are counted by hash bucket to bound each task's memory and shuffle output regardless of key cardinality.
NUM_HASH_BUCKETS = 1 << 18

SMALL_INPUT_TASKS = 64

# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for Parquet is the compressed size of the columns.

    Does not trigger a job. Filters and aggregates are assumed to keep all rows, so stage a table to get its true size.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input tables without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= settings.SMALL_INPUT_BYTES.read(df.sparkSession)


def estimate_num_partitions(df: DataFrame) -> int:
    """Choose a partition count that uses the available cores and keeps partition size bounded as the input grows."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(spark.sparkContext.defaultParallelism, SMALL_INPUT_TASKS)
    return max(
        min_partitions, math.ceil(input_bytes / settings.BYTES_PER_TASK.read(spark))
    )


def repartition_small_input(
    df: DataFrame, *keys: str, read_from: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across the cores by the next step's grouping keys.

    A few megabytes of Parquet produce a single scan task, yet take seconds to parse. Larger inputs, sized by
    `read_from` if given, are returned unchanged so that they are partially aggregated before any shuffle.
    """
    if not is_small(df if read_from is None else read_from):
        return df
    return df.repartition(
        min(df.sparkSession.sparkContext.defaultParallelism, SMALL_INPUT_TASKS), *keys
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, which must not be skewed, so that later steps on these keys need no shuffle."""
    return (
        repartition_small_input(df, *keys)
        if is_small(df)
        else df.repartition(estimate_num_partitions(df), *keys)
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"pmod(xxhash64({','.join(keys)}), {NUM_HASH_BUCKETS})"


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hash (`_group`) and split count (`_parts`) of each group that is too large for one task.

    Returns at most `MAX_SKEWED_GROUPS` rows. Groups beyond the limit are treated as unskewed, and hash
    collisions may mark small groups as skewed. Neither affects query results.
    """
    rows_per_task = settings.SKEW_THRESHOLD_ROWS.read(df.sparkSession)
    group_sizes = (
        df.groupBy(expr(_group_hash(keys)).alias("_group"))
        .count()
        .filter(col("count") > rows_per_task)
    )
    n_splits = least(
        ceil(col("count") / rows_per_task), lit(MAX_SPLITS_PER_GROUP)
    ).cast("int")
    return (
        group_sizes.orderBy(desc("count"), "_group")
        .limit(MAX_SKEWED_GROUPS)
        .select("_group", n_splits.alias("_parts"))
    )


def build_skew_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the groups from `find_skewed_groups`, or None if there are none.

    Triggers a job to count the groups, unless the whole table is small enough for one task.
    """
    if is_small(df):
        return None
    hashes = ",".join(
        f"{group}L" for group, _ in find_skewed_groups(df, keys).collect()
    )
    return expr(f"{_group_hash(keys)} IN ({hashes})") if hashes else None


def repartition_large_input(
    df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
    read_from: DataFrame,
    weight: int = 1,
) -> DataFrame:
    """Repartition a large input by `keys` into partitions of bounded size, ahead of steps on these keys.

    Aggregating before the shuffle sorts each scan task's entire input, which only pays off for skewed groups, so
    `pre_aggregate` is applied to those alone. Skew is measured on `read_from`, the stored table that `df` derives from.
    An input that fits in one task is returned unchanged. `weight` multiplies the partition count for large rows.
    """
    if estimate_input_bytes(read_from) <= settings.BYTES_PER_TASK.read(df.sparkSession):
        return df
    if (is_skewed := build_skew_condition(read_from, keys)) is not None:
        df = df.filter(~is_skewed).unionByName(pre_aggregate(df.filter(is_skewed)))
    return df.repartition(weight * estimate_num_partitions(read_from), *keys)


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table with one row per join key.

    The dimension is broadcast if it is known to be small. Otherwise fact rows with skewed keys are salted by
    their `salt_by` columns, and only the dimension rows for those keys are replicated. Skew detection scans
    the fact table's join keys a second time, so `facts` should be materialized.
    """
    if estimate_size_bytes(dimension) <= settings.BROADCAST_BYTES.read(
        facts.sparkSession
    ):
        return facts.join(broadcast(dimension), list(on), how)

    skewed_groups = broadcast(find_skewed_groups(facts, on))
    n_splits = coalesce("_parts", lit(1))
    n_partitions = estimate_num_partitions(facts)
    default_partitions = int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fits_one_task = estimate_input_bytes(facts) <= settings.BYTES_PER_TASK.read(
        facts.sparkSession
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_group", expr(_group_hash(on))).join(
            skewed_groups, "_group", "left"
        )
        salted = joined.select(*df.columns, salt.alias("_salt"))
        return (
            salted.repartition(n_partitions, *on, "_salt")
            if n_partitions > default_partitions and not fits_one_task
            else salted
        )

    salted_facts = add_salt(facts, pmod(F.hash(*salt_by), n_splits))
    replicated_dimension = add_salt(dimension, explode(sequence(lit(0), n_splits - 1)))
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")
