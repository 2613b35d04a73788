"""Cluster near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Identical vectors are deduplicated first. Each remaining vector is indexed in its nearest cell and also probes the
next nearest ones. Cells are split into tiles of bounded size, in which query vectors are compared with the cell's
indexed vectors (the candidates) in double precision. A tile emits a count and one link per vector, never all pairs.
"""

import math
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from ratemill.llm import multi_index
from ratemill.llm.batches import to_list_array
from ratemill.llm.steps import fingerprint, join_skewed, store, stored, assign_tiles
from ratemill.llm.union_find import union_find

TILE_SIDE = 1024

_SAMPLE_ROWS_PER_CENTROID = 8


@stored
def embedding_duplicates(
    vectors: DataFrame,
    cosine: float,
    recall: float = 0.98,
    cell_rows: int = 128,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding`s have a cosine similarity of at least `cosine`.

    Returns one row per input row: `vec_id`; `n_links`, the number of other rows directly linked to it;
    `component_id`, the minimum `vec_id` in its connected component; and `kept`, whether `vec_id` equals
    `component_id`. Other columns are dropped.

    There are no false positives. The index is tuned to reach `recall` for pairs exactly at the `cosine` threshold;
    recall is higher for more similar pairs. Its codebooks are fitted on the `sample_rows` vectors with the smallest
    hashes, and sized for about `cell_rows` vectors per label and cell. All rows are indexed.

    A row has no links, and is kept, if its id, label or vector is null, or if the vector is empty, zero, or has a
    null or non-finite element. Vectors of different dimensions are not compared. Duplicate rows are linked to each
    other, and rows with the same `vec_id` share a component.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    rows = rows.withColumn(
        "content", when(_is_valid_embedding(), fingerprint("label", "embedding"))
    )
    points = rows.filter("content IS NOT NULL").groupBy("content")
    points = points.agg(
        F.min("vec_id").alias("id"),
        count("*").alias("copies"),
        first(struct("label", size("embedding").alias("length"))).alias("space"),
        first("embedding").alias("vector"),
    )
    points = store(points.withColumn("point", monotonically_increasing_id()))

    indexed = store(
        points.drop("content").withColumn(
            "cells",
            _fit_and_assign_cells(points, cosine, recall, cell_rows, sample_rows),
        )
    )
    tile_links = _assign_tiles(indexed).groupBy("space", "cell", "tile")
    schema = points.selectExpr(
        "point", "copies AS links", "id", "id AS anchor"
    ).schema.toNullable()
    tile_links = store(
        tile_links.applyInArrow(
            lambda tile: _link_vectors_in_tile(tile, cosine), schema
        )
    )

    link_counts = tile_links.groupBy("point").agg(F.sum("links").alias("links"))
    point_stats = points.select("content", "point", "id", "copies").join(
        link_counts, "point", "left"
    )
    members = store(
        join_skewed(
            rows.select("vec_id", "content"), point_stats, "content", "left"
        ).drop("content")
    )
    components = union_find(
        tile_links.select("id", "anchor").union(members.select("id", "vec_id").dropna())
    )
    return join_skewed(
        members, components.toDF("vec_id", "root"), "vec_id", "left"
    ).select(
        "vec_id",
        expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        coalesce("root", "vec_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    return col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & is_nonzero


def _fit_and_assign_cells(
    points: DataFrame, cosine: float, recall: float, cell_rows: int, sample_rows: int
) -> Column:
    """Fit the index and return the cells that each `vector` probes, starting with the one it is indexed in."""
    space_sizes = points.groupBy("space").count()
    n_points, weighted_mean_size = space_sizes.selectExpr(
        "sum(count)", "sum(pow(count, 2)) / sum(count)"
    ).first()
    if not n_points:
        return array().cast("array<int>")
    # Without this prefilter, every task would send its local top-k hashes to the single task that takes the sample.
    hash_prefilter = (
        col("content.high") / 2.0**64 + 0.5 <= (2 * sample_rows + 100) / n_points
    )
    sample = (
        points.filter(hash_prefilter)
        .orderBy("content")
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    target_centroids = max(4, math.ceil(math.sqrt(weighted_mean_size / cell_rows)))
    width = 2 * math.ceil(np.median(sample.value_lengths().to_numpy()) / 2)
    rng = np.random.default_rng(0)
    unit_vectors = _to_unit_vectors(sample, width)
    # Training vectors are closer to the centroids than unseen ones, so tune recall on a 25% holdout.
    train = unit_vectors[len(sample) // 4 :]
    holdout = unit_vectors[: len(sample) // 4 or 1]
    codebooks = multi_index.fit_codebooks(
        train, min(target_centroids, len(train) // _SAMPLE_ROWS_PER_CENTROID or 1), rng
    )
    n_probes = multi_index.estimate_probe_count(holdout, codebooks, cosine, recall, rng)

    def get_probe_cells(batch: pa.Array) -> pa.Array:
        blocks = (
            _to_unit_vectors(batch.slice(start, TILE_SIDE), width)
            for start in range(0, len(batch), TILE_SIDE)
        )
        nearest_cells = partial(multi_index.nearest_cells, codebooks=codebooks)
        cells = np.vstack(
            [
                np.column_stack(list(islice(nearest_cells(block), n_probes)))
                for block in blocks
            ]
        )
        return to_list_array(
            cells.ravel().astype(np.int32), np.arange(len(cells) + 1) * n_probes
        )

    return arrow_udf(get_probe_cells, "array<int>")("vector")


def _assign_tiles(indexed: DataFrame) -> DataFrame:
    probes = indexed.withColumn("home", col("cells")[0]).withColumn(
        "cell", explode("cells")
    )
    sizes = probes.groupBy("space", "cell").agg(
        count("*").alias("guests"), expr("count_if(cell = home) AS hosts")
    )
    probes = join_skewed(probes, sizes.filter("hosts > 0"), ["space", "cell"])

    def with_tiles(rows: DataFrame, is_query: bool) -> DataFrame:
        tile = assign_tiles("point", is_query, col("guests"), col("hosts"), TILE_SIDE)
        return (
            rows.withColumn("tile", tile)
            .withColumn("is_guest", lit(is_query))
            .drop("guests", "hosts")
        )

    return with_tiles(probes.withColumn("cells", array("home")), True).union(
        with_tiles(probes.filter("cell = home"), False)
    )


def _link_vectors_in_tile(tile: pa.Table, cosine: float) -> pa.Table:
    """Return each linked vector's link count and its `anchor`, the id of its component root within this tile."""
    is_query = tile["is_guest"].to_numpy()
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    point_ids, copies, primary_cells = (
        tile[name].to_numpy() for name in ("point", "copies", "home")
    )
    vectors = _rescale_vectors(tile["vector"].combine_chunks()).reshape(len(tile), -1)
    norms = np.linalg.norm(vectors, axis=1)
    is_link = (
        vectors[queries]
        @ vectors[candidates].T
        / np.outer(norms[queries], norms[candidates])
        >= cosine
    )

    # Vectors that probe each other's cells are compared twice. Count the pair only when the query has the lower `point`.
    query_cells, cell_idx = np.unique(primary_cells[queries], return_inverse=True)
    candidate_probes = tile["cells"].combine_chunks().take(candidates)
    probed_cells = candidate_probes.flatten().to_numpy()
    candidate_idx = candidate_probes.value_parent_indices().to_numpy()
    is_mutual = np.zeros((len(query_cells), len(candidates)), bool)
    is_query_cell = np.isin(probed_cells, query_cells)
    is_mutual[
        np.searchsorted(query_cells, probed_cells[is_query_cell]),
        candidate_idx[is_query_cell],
    ] = True
    src, dst = np.nonzero(
        is_link
        & (
            ~is_mutual[cell_idx]
            | np.less.outer(point_ids[queries], point_ids[candidates])
        )
    )
    src, dst = queries[src], candidates[dst]

    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    root_ids = tile["id"].take(_find_component_roots(src, dst, len(tile)))
    result = pa.table(
        [tile["point"], link_counts.astype(np.int64), tile["id"], root_ids],
        ["point", "links", "id", "anchor"],
    )
    return result.filter(link_counts > 0)


def _find_component_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    roots = np.arange(n)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Flatten to doubles, scaling each vector by a power of two to avoid overflow and underflow when squaring."""
    values = vectors.flatten().to_numpy().astype(float)
    row_idx = vectors.value_parent_indices().to_numpy()
    max_abs = np.zeros(len(vectors))
    np.maximum.at(max_abs, row_idx, np.abs(values))
    return np.ldexp(values, -np.frexp(max_abs)[1][row_idx])


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return unit vectors of dimension `width`. Shorter inputs are zero-padded; longer ones are wrapped and summed."""
    row_idx = vectors.value_parent_indices().to_numpy()
    offsets = vectors.offsets.to_numpy()
    flat_idx = (
        row_idx * width
        + (np.arange(len(row_idx)) - (offsets - offsets[0])[row_idx]) % width
    )
    return multi_index.l2_normalize(
        np.bincount(flat_idx, _rescale_vectors(vectors), len(vectors) * width).reshape(
            -1, width
        )
    )
