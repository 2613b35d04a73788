"""Synthetic corpora and brute-force reference implementations of logic shared by several operators."""

import random
import string
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "kept",
    "source",
    "rank",
    "group",
    "digest",
    "found",
    "document",
    "content",
    "size",
    "a.b",
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` and add all `CONFLICTING_COLUMNS` with a sentinel value."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns({name: lit("untouched") for name in CONFLICTING_COLUMNS})


def preserves_extra_columns(result_df: DataFrame) -> bool:
    return all(
        row[name] == "untouched"
        for row in result_df.collect()
        for name in CONFLICTING_COLUMNS
    )


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        random_words(rng, 1)[0] if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def jaccard_groups(sets: dict, percent: int) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""

    def is_similar(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        return 100 * (intersection_size := len(a & b)) >= percent * (
            len(a) + len(b) - intersection_size
        )

    return reference_connected_components(
        sets, ((a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b]))
    )
