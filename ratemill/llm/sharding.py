"""Shuffle rows uniformly at random into equal-sized shards without a global sort.

Input rows are hashed into source blocks, and output positions are divided into target blocks. The number of rows
each source sends to each target is sampled first, from the hypergeometric distribution that a uniform permutation
implies. Each source then permutes its rows and distributes them according to those counts, and each target permutes
the rows it receives. See Gustedt, "Efficient sampling of random permutations" (2008). Only the count matrix is
computed on the driver.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    split,
    struct,
    xxhash64,
)

# Size limit for the communication matrix, which is broadcast.
MAX_MATRIX_CELLS = 1 << 24

# NumPy's hypergeometric sampler requires a population smaller than this.
_NUMPY_MAX_POPULATION = 10**9


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    key_cols: Sequence[str] = ("doc_id", "text"),
    num_blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with the larger shards first. The result depends only on the values of
    `key_cols` and the seed, not on file layout, partitioning or task retries. Each sort handles about
    1 / `num_blocks` of the rows, even with few shards or with many rows sharing a text or source.

    Null keys are treated as ordinary values. Rows with equal keys must be exact duplicates; each gets its own slot,
    but they are adjacent in their source block. Existing `shard` and `slot` columns are overwritten. Empty input
    produces empty output.
    """
    blocks_per_shard = math.ceil(num_blocks / num_shards)
    if num_blocks * num_shards * blocks_per_shard > MAX_MATRIX_CELLS:
        raise ValueError(f"{num_shards} shards need fewer than {num_blocks} blocks.")
    hashed_df = df.select(
        struct("*").alias("row"),
        pmod(xxhash64(lit(seed), lit("block"), *key_cols), num_blocks)
        .cast("int")
        .alias("source"),
        xxhash64(lit(seed), lit("order"), *key_cols).alias("lot"),
        xxhash64(lit(seed), lit("tie"), *key_cols).alias("tie"),
    )
    source_sizes = np.zeros(num_blocks, np.int64)
    for source, size in hashed_df.groupBy("source").count().collect():
        source_sizes[source] = size
    shard_sizes = _split_evenly(int(source_sizes.sum()), num_shards)
    target_sizes = np.array(
        [_split_evenly(size, blocks_per_shard) for size in shard_sizes]
    )
    matrix = sample_communication_matrix(
        source_sizes, target_sizes.ravel(), np.random.default_rng(seed)
    )

    ranked_df = hashed_df.withColumn(
        "rank",
        row_number().over(Window.partitionBy("source").orderBy("lot", "tie")) - 1,
    )
    routed_df = _with_target(ranked_df, matrix)
    target_window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), "source", "rank"), "source", "rank"
    )
    slot_offsets = (np.cumsum(target_sizes, axis=1) - target_sizes).ravel().tolist()
    slot_offset = from_json(lit(json.dumps(slot_offsets)), "array<bigint>")[
        col("target")
    ]
    numbered_df = routed_df.withColumn(
        "slot", slot_offset + row_number().over(target_window) - 1
    )
    row = (
        col("row")
        .withField("shard", expr(f"int(target div {blocks_per_shard})"))
        .withField("slot", col("slot"))
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned as `shard=N` and sorted by `slot` within each file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows that a uniform permutation moves from each source block to each target block."""
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    remaining_capacity = target_sizes.copy()
    for source in np.flatnonzero(source_sizes):
        matrix[source] = _sample_block_counts(
            remaining_capacity, int(source_sizes[source]), rng
        )
        remaining_capacity -= matrix[source]
    return matrix


def _sample_block_counts(
    block_sizes: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `n` positions without replacement and return the count per block."""
    if len(block_sizes) == 1:
        return np.array([n])
    if block_sizes.sum() < _NUMPY_MAX_POPULATION:
        return rng.multivariate_hypergeometric(block_sizes, n)
    left, right = np.array_split(block_sizes, 2)
    n_left = _sample_hypergeometric(int(left.sum()), int(right.sum()), n, rng)
    return np.concatenate(
        [
            _sample_block_counts(left, n_left, rng),
            _sample_block_counts(right, n - n_left, rng),
        ]
    )


def _sample_hypergeometric(
    n_good: int, n_bad: int, n: int, rng: np.random.Generator
) -> int:
    """Draw a hypergeometric variate by inverse transform sampling, for any population size.

    By Hoeffding's inequality, the truncated tails have a probability mass below 1e-21.
    """
    mean = n * n_good // (n_good + n_bad)
    max_deviation = 5 * math.isqrt(n) + 6
    support = np.arange(
        max(0, n - n_bad, mean - max_deviation),
        min(n, n_good, mean + max_deviation) + 1,
    )
    k = support[:-1].astype(float)
    log_ratios = np.log((n_good - k) * (n - k) / ((k + 1) * (n_bad - n + k + 1)))
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(support, p=weights / weights.sum()))


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _with_target(ranked_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Assign each row a target block by binary searching for its rank in its source block's cumulative counts."""
    df = ranked_df.join(
        broadcast(_build_cumulative_counts(ranked_df.sparkSession, matrix)), "source"
    ).withColumn("target", lit(0))
    for bit in reversed(range((matrix.shape[1] - 1).bit_length())):
        step = 1 << bit
        df = df.withColumn(
            "target",
            expr(f"target + if(get(sent, target + {step - 1}) <= rank, {step}, 0)"),
        )
    return df.select("row", "source", "rank", "target")


def _build_cumulative_counts(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    json_lines = "\n".join(
        json.dumps(row, separators=(",", ":"))
        for row in np.cumsum(matrix, axis=1).tolist()
    )
    df = spark.range(1, numPartitions=1).select(
        posexplode(split(lit(json_lines), "\n")).alias("source", "sent")
    )
    return df.withColumn("sent", from_json("sent", "array<bigint>"))
