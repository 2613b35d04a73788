"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed first. LSH banding of SetSketch registers generates candidate
pairs, which are pruned by the joint likelihood of their sketches and then verified on their full shingle sets.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, first, struct
from xxhash import xxh3_64_intdigest

from ratemill.llm import set_sketch
from ratemill.llm.batches import (
    to_list_array,
    compute_group_offsets,
    map_text_pairs,
    map_texts,
    get_bytes_and_offsets,
    split_words,
)
from ratemill.llm.similar_sets import BITMAP_WORDS, JaccardConfig, find_similar_groups
from ratemill.llm.steps import join_skewed, store, stored

_SKETCH_SCHEMA = (
    "struct<high:bigint,low:bigint,size:bigint,registers:binary,bands:array<bigint>>"
)


@stored
def near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Cluster documents whose `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text shorter than `width` words is
    a single shingle. The threshold is inclusive; a pair exactly at it is missed at most once in 10,000 times.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum `doc_id` in the connected
    component) and `kept` (whether the row has that id). Rows with null text, no words or a null `doc_id` match
    nothing, and a null `doc_id` is always kept. Rows sharing a `doc_id` form one node with all their edges. Other
    columns are dropped.
    """
    texts = documents.select(col("doc_id").alias("id"), "text")
    sketch_fn = partial(
        _compute_sketches, width=width, band_size=set_sketch.band_size(percent / 100)
    )
    sketches = store(
        texts.select(
            "id", map_texts("text", sketch_fn, _SKETCH_SCHEMA).alias("set")
        ).select("id", "set.*")
    )

    eligible = sketches.filter("size > 0 AND id IS NOT NULL")
    sketch = first(struct("size", "registers")).alias("sketch")
    deduped = store(
        eligible.groupBy("high", "low").agg(
            F.min("id").alias("id"), first("bands").alias("bands"), sketch
        )
    )
    jaccard = JaccardConfig(
        percent,
        partial(_is_candidate_pair, percent=percent),
        lambda a, b: map_text_pairs(
            a,
            b,
            partial(_compute_overlaps, width=width),
            "struct<shared:bigint,total:bigint>",
        ),
        partial(_build_shingle_bitmaps, width=width),
    )
    exact_matches = join_skewed(
        eligible,
        deduped.select("high", "low", col("id").alias("first")),
        ["high", "low"],
    )
    groups = find_similar_groups(
        deduped.select("id", "bands", "sketch"),
        texts,
        jaccard,
        exact_matches.select("id", "first"),
    )

    return join_skewed(sketches, groups.toDF("id", "root"), "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("root", "id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate with `near_duplicates`, returning the unmodified rows with the minimum `doc_id` in each group."""
    duplicate_ids = (
        near_duplicates(documents, **options).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes, sorted and deduplicated within each text, and the text index of each hash."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxh3_64_intdigest, words.distinct), np.uint64)[words.index]
    offsets = compute_group_offsets(words.text, len(texts))
    positions = np.arange(len(hashes))

    # Zero-pad between texts so that a text shorter than `width` still produces one full shingle.
    padded_positions = positions + words.text * (width - 1)
    padded = np.zeros(len(hashes) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[padded_positions] = hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes = (
            window_hashes * np.uint64(0xD1342543DE82EF95)
            + padded[i : i + len(window_hashes)]
        )

    is_start = (positions == offsets[words.text]) | (
        positions + width <= offsets[words.text + 1]
    )
    shingles = set_sketch.mix64(window_hashes[padded_positions[is_start]])
    text_indices = words.text[is_start]
    for start, stop in pairwise(
        compute_group_offsets(text_indices, len(texts)).tolist()
    ):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_new], text_indices[is_new]


def _compute_sketches(texts: pa.Array, width: int, band_size: int) -> pa.StructArray:
    shingles, text_indices = compute_shingle_sets(texts, width)
    sizes = np.bincount(text_indices, minlength=len(texts))
    digests = np.zeros((2, len(texts)), np.uint64)
    np.add.at(digests[0], text_indices, shingles)
    np.add.at(digests[1], text_indices, set_sketch.mix64(shingles))
    registers = set_sketch.sketch(shingles, sizes)
    columns = [
        *digests.view(np.int64),
        sizes,
        pa.array([row.tobytes() for row in registers], pa.binary()),
        _matrix_to_list_array(set_sketch.band_keys(registers, band_size)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["high", "low", "size", "registers", "bands"]
    )


def _is_candidate_pair(a: Column, b: Column, percent: int) -> Column:
    def may_reach_threshold(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        sides = lefts, rights
        sizes = [side.field("size").to_numpy() for side in sides]
        registers = [
            get_bytes_and_offsets(side.field("registers"))[0]
            .view("<u2")
            .reshape(len(side), -1)
            for side in sides
        ]
        passes_size_filter = 100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)
        return pa.array(
            passes_size_filter
            & set_sketch.SketchComparison(*registers, *sizes).may_reach(percent / 100)
        )

    return arrow_udf(may_reach_threshold, "boolean").asNondeterministic()(a, b)


def _compute_overlaps(lefts: pa.Array, rights: pa.Array, width: int) -> pa.StructArray:
    texts = pa.concat_arrays([lefts, rights]).dictionary_encode()
    shingles, text_indices = compute_shingle_sets(texts.dictionary, width)
    shingle_sets = np.split(
        shingles, compute_group_offsets(text_indices, len(texts.dictionary))[1:-1]
    )
    pairs = [
        (shingle_sets[a], shingle_sets[b])
        for a, b in texts.indices.to_numpy().reshape(2, -1).T
    ]
    intersection_sizes = [
        len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs
    ]
    return pa.StructArray.from_arrays(
        [intersection_sizes, [len(a) + len(b) for a, b in pairs]], ["shared", "total"]
    )


def _build_shingle_bitmaps(texts: DataFrame, width: int) -> DataFrame:
    def compute_bitmaps(batch: pa.Array) -> pa.StructArray:
        shingles, text_indices = compute_shingle_sets(batch, width)
        bitmaps = np.zeros((len(batch), BITMAP_WORDS), np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            (text_indices, (shingles >> 6) % BITMAP_WORDS),
            np.uint64(1) << (shingles & 63),
        )
        columns = [
            np.bincount(text_indices, minlength=len(batch)),
            _matrix_to_list_array(bitmaps.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "bitmap"])

    bitmap_col = map_texts(
        "text", compute_bitmaps, "struct<size:bigint,bitmap:array<bigint>>"
    )
    return texts.select("id", bitmap_col.alias("set")).select("id", "set.*")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
