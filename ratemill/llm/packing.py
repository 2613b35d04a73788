"""Pack documents into fixed-length training sequences using first-fit decreasing within random groups.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into groups, so each group
reflects the corpus's length distribution and can be packed independently by one task with little extra padding.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from ratemill.llm.tokens import ID_BYTES, token_ids


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack all tokens into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `doc_tokens`, `start` (position in the document), `length`, `ids`,
    `sequence_id` and `offset` (position in the sequence, packed contiguously from 0). Sequence ids are unique but
    not consecutive. The expected group size is at most `group_pieces`, regardless of individual document lengths.

    Null or empty text produces only `end_id`. Rows with a null or duplicate `doc_id` are packed normally, and other
    columns are dropped. Ties in length are broken by `doc_id` and `start`, so the result does not depend on input
    partitioning. Empty input produces empty output.
    """
    n_documents, n_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    n_groups = max(
        1, math.ceil((n_documents + (n_bytes or 0) / capacity) / group_pieces)
    )

    ids = concat(
        token_ids(documents.sparkSession, "text", tokenizer_path),
        lit(_token_id_to_bytes(end_id)),
    )
    pieces = _split_documents(documents.select("doc_id", ids.alias("ids")), capacity)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")),
        ]
        group = group.drop_columns("group").sort_by(order)
        bins, offsets = np.array(
            list(first_fit(group["length"].to_pylist(), capacity)), np.int64
        ).T
        sequence_ids = bins * n_groups + key[0].as_py()
        return group.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    schema = pieces.selectExpr(
        "*", "length AS sequence_id", "length AS offset"
    ).schema.toNullable()
    group_id = pmod(xxhash64("doc_id", "start", "ids", lit(seed)), n_groups).cast("int")
    # Assign groups to partitions round-robin rather than by hash to balance the load across tasks.
    n_partitions = min(
        n_groups, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = pieces.withColumn("group", group_id).repartitionById(
        n_partitions, "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, schema)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its `ids`, right-padded with `pad_id`, and its piece `lengths` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            rpad(ids, capacity * ID_BYTES, lit(_token_id_to_bytes(pad_id))).alias(
                "ids"
            ),
            col("parts.length").alias("lengths"),
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield (bin index, offset) for each length using first-fit bin packing.

    Bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _split_documents(documents: DataFrame, capacity: int) -> DataFrame:
    with_token_counts = documents.withColumn(
        "doc_tokens", expr(f"length(ids) div {ID_BYTES}")
    )
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(capacity))
    return with_token_counts.withColumn("start", explode(starts)).select(
        "doc_id",
        "doc_tokens",
        "start",
        least(col("doc_tokens") - col("start"), lit(capacity)).alias("length"),
        substring(
            "ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
        ).alias("ids"),
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")
