"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
with the logarithm of a component's size, and no step collects a node's neighbours.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from ratemill.operators.skew import skew_aware_join
from ratemill.workspace import restage, stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map every `node` in the two-column `edge_list` to its `root`, the smallest node in its component.

    Roots themselves have no output row.
    """
    endpoint_cols = edge_list.columns
    edges = _canonicalize_edges(
        edge_list.select(greatest(*endpoint_cols), least(*endpoint_cols))
    )
    edges = stage(edges.mapInArrow(_collapse_batches, edges.schema))
    while not _is_star_forest(edges):
        edges = restage(restage(edges, _large_star), _small_star)
    return edges


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Rename (larger, smaller) pairs to (`node`, `root`), dropping self-loops and duplicates."""
    return pairs.toDF("node", "root").filter(col("node") != col("root")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges,
        _find_min_neighbours(edges).toDF("root", "least"),
        ["root"],
        ["node"],
        "left",
    )
    return _canonicalize_edges(joined.select("node", coalesce("least", "root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour, replacing the original edges."""
    min_neighbours = _find_min_neighbours(edges)
    return _canonicalize_edges(
        skew_aware_join(edges, min_neighbours, ["node"], ["root"])
        .select("root", "least")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge, pointing directly to a root."""
    endpoints = edges.select("node", lit(True).alias("leaves")).union(
        edges.select("root", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("leaves") & (count("*") > 1)).alias("is_tangled")
    )
    return nodes.filter("is_tangled").isEmpty()


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each Arrow batch's edges into stars with union-find, saving iterations on short chains."""
    for batch in batches:
        parents = {}
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(_find_root(node, parents) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        yield pa.record_batch(
            [list(parents), [_find_root(node, parents) for node in parents]],
            schema=batch.schema,
        )


def _find_root(node, parents: dict):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
