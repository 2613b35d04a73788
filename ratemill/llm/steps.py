"""Join and materialization helpers for the corpus operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ratemill.operators.skew import estimate_size_bytes, estimate_input_bytes
from ratemill.settings import BROADCAST_BYTES
from ratemill.workspace import stage, temporary_staging

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Approximate bytes of Parquet input per write task after `compact_partitions`.
BYTES_PER_WRITER = 64 << 20

_ALL_PARTITIONS = 1 << 30


@contextmanager
def setting(spark: SparkSession, key: str, value: bool | int | str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared staging directory, read it back, and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        return stage(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stored(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate staging tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_staging():
            return outer_context.run(store, compute(*args, **kwargs))

    return wrapper


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a small aggregate or filter result to one partition per core, or more if its input is large.

    Spark sizes tasks by their input, so it would otherwise write such a result as many small files. On a mounted
    file system, Hadoop without its native library spawns subprocesses from the executor for each file.

    A coalesced task processes its parent partitions sequentially. Avoid combining this with a shuffled hash join,
    whose hash tables are freed only when the task ends.
    """
    num_partitions = min(
        math.ceil(estimate_input_bytes(rows) / BYTES_PER_WRITER), _ALL_PARTITIONS
    )
    return rows.coalesce(
        max(rows.sparkSession.sparkContext.defaultParallelism, num_partitions)
    )


def join_skewed(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a table whose size grows with it.

    `table` is broadcast only if it is known to be small. Otherwise adaptive query execution splits skewed
    partitions, provided that both sides come directly from a shuffle and no downstream operator relies on the
    join's partitioning. Optimizer barriers on both inputs and the output ensure this by hiding their partitioning
    from the planner.
    """
    if estimate_size_bytes(table) <= BROADCAST_BYTES.read(facts.sparkSession):
        return facts.join(broadcast(table), on, how)
    return add_optimizer_barrier(
        add_optimizer_barrier(facts).join(add_optimizer_barrier(table), on, how)
    )


def assign_tiles(
    id_col: str, is_left: bool, left_count: Column, right_count: Column, tile_size: int
) -> Column:
    """Explode each row into tile ids so that every left/right pair in a group shares exactly one tile.

    Each tile holds up to roughly `tile_size` rows per side, regardless of group size.
    """
    grid_rows = ceil(left_count / tile_size)
    grid_cols = ceil(right_count / tile_size)
    if is_left:
        first_tile = pmod(xxhash64(id_col), grid_rows) * grid_cols
        return explode(sequence(first_tile, first_tile + grid_cols - 1))
    return explode(
        sequence(
            pmod(xxhash64(id_col), grid_cols), grid_rows * grid_cols - 1, grid_cols
        )
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash for equality comparisons. The collision probability across 10^12 rows is 10^-14."""
    return struct(
        xxhash64(lit(1), *columns).alias("high"),
        xxhash64(lit(2), *columns).alias("low"),
    )


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op coalesce that hides the partitioning from the planner and breaks whole-stage code generation."""
    return rows.coalesce(_ALL_PARTITIONS)
