"""Running totals and forward fills over groups that may be too large for one task.

A window processes each group in a single task. Skewed groups are instead range-partitioned into blocks of
consecutive rows. Windows run within each block, and only one summary row per block is combined across the group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from ratemill.workspace import stage


def before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def up_to(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows of each group, with a one-based `rank`.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only a few rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


@dataclass(frozen=True)
class WindowSum:
    """The sum of `value` over a window frame: `before`, `up_to` or `whole`."""

    value: Column
    frame: Callable[[WindowSpec], WindowSpec] = up_to

    def of(self, values: Column) -> Column:
        return F.sum(values)

    def of_block(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, carry_in: Column, local_value: Column) -> Column:
        return (
            carry_in
            if self.frame is whole
            else coalesce(carry_in + local_value, carry_in, local_value)
        )


@dataclass(frozen=True)
class LastNonNull:
    """The last non-null `value` in a window frame: `before` or `up_to`."""

    value: Column
    frame: Callable[[WindowSpec], WindowSpec] = up_to

    def of(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def of_block(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, carry_in: Column, local_value: Column) -> Column:
        return coalesce(local_value, carry_in)


def row_number() -> WindowSum:
    """Return a window aggregate that numbers each group's rows from 1."""
    return WindowSum(lit(1))


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    crowded: Column | None,
    **columns: WindowSum | LastNonNull,
) -> DataFrame:
    """Add `columns` as window aggregates over each group. `order` must be unique within a group.

    `crowded` selects the skewed groups to split into blocks; see `ratemill.operators.skew.build_skew_condition`.
    """
    if crowded is None:
        return rows.withColumns(
            _build_window_exprs(columns, Window.partitionBy(*keys).orderBy(*order))
        )
    rows = stage(rows)
    non_skewed = with_window_columns(
        rows.filter(~crowded), keys, order, None, **columns
    )
    return non_skewed.unionByName(
        _with_blockwise_window_columns(rows.filter(crowded), keys, order, columns)
    )


def _build_window_exprs(
    columns: Mapping[str, WindowSum | LastNonNull], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.of(agg.value).over(agg.frame(window)) for name, agg in columns.items()
    }


def _with_blockwise_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, WindowSum | LastNonNull],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep them consistent for both downstream steps.
    n_blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stage(
        rows.repartitionByRange(n_blocks, *keys, *order).withColumn(
            "_block", spark_partition_id()
        )
    )
    summaries = blocks.groupBy(struct(*keys).alias("_keys"), "_block").agg(
        *(agg.of_block(struct(*order)).alias(name) for name, agg in columns.items())
    )
    window = Window.partitionBy("_keys").orderBy("_block")
    carry_in = summaries.select(
        "_keys",
        "_block",
        *(
            agg.of(col(name))
            .over(whole(window) if agg.frame is whole else before(window))
            .alias(f"_{name}_in")
            for name, agg in columns.items()
        ),
    )
    partitioned_blocks = blocks.repartitionById(n_blocks, "_block").withColumn(
        "_keys", struct(*keys)
    )
    # Safe to broadcast: the summary count is at most the number of ranges plus skewed groups, regardless of row count.
    joined = partitioned_blocks.join(broadcast(carry_in), ["_keys", "_block"])
    local_exprs = _build_window_exprs(
        columns, Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    combined_exprs = {
        name: agg.combine(col(f"_{name}_in"), local_exprs[name])
        for name, agg in columns.items()
    }
    return joined.withColumns(combined_exprs).drop(*carry_in.columns)
