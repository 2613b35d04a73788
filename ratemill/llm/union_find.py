"""Union-find over an edge list, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from ratemill.llm.steps import compact_partitions, join_skewed, store


def union_find(edges: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `edges` to `root`, the minimum of its connected component. Roots are omitted.

    Each iteration attaches every node and its other parents to its smallest parent, then applies path halving. No
    step collects a node's edges or a whole component, and the iteration count is logarithmic in component size.
    """
    endpoint_cols = edges.columns
    forest = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while True:
        min_parents = forest.groupBy("node").agg(F.min("root").alias("least"))
        merged = join_skewed(forest, min_parents, "node").selectExpr(
            "if(root = least, node, root) AS node",
            "least AS root",
            "root != least AS moved",
        )
        compressed = join_skewed(
            merged, min_parents.toDF("root", "above"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(above, root) AS root",
            "moved OR above IS NOT NULL AS moved",
        )
        updated = store(
            compact_partitions(
                compressed.groupBy("node", "root").agg(F.max("moved").alias("moved"))
            )
        )
        forest = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return forest
