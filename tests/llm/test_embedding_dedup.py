"""Test multi-index cell ordering and embedding deduplication against brute-force search on synthetic vectors."""

import math

import numpy as np

from ratemill.llm import embedding_dedup, multi_index
from ratemill.llm.embedding_dedup import embedding_duplicates
from tests.llm.support import reference_connected_components, table
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = multi_index.l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def get_actual_and_expected(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> tuple[list, list]:
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    vectors_df = table(
        spark,
        zip(range(len(labels)), (3 * vectors).tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    return (
        collect_sorted_rows(embedding_duplicates(vectors_df, 0.93, **options)),
        expected,
    )


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 8))
    codebooks = multi_index.fit_codebooks(vectors, 6, rng)
    centroids = np.array(
        [[*first, *second] for first in codebooks[0] for second in codebooks[1]]
    )
    expected_order = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert np.array_equal(
        np.column_stack(list(multi_index.nearest_cells(vectors, codebooks))),
        expected_order,
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = multi_index.l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(
                originals, np.tile([0.9301, 0.9301, 0.9301, 0.9299], 500), rng
            ),
        ]
    )
    actual, expected = get_actual_and_expected(
        spark, vectors, np.zeros(4000, int), cell_rows=8, sample_rows=1000
    )
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.95 * sum(
        expected_row[1] for expected_row in expected
    )


def test_dense_duplicate_clusters_are_counted_exactly_across_tiles(
    spark_at_scale, monkeypatch
):
    rng = np.random.default_rng(3)
    originals = multi_index.l2_normalize(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(np.tile(originals[0], (200, 1)), 0.995, rng)
    vectors = rng.permutation(
        np.vstack([originals, cluster, cluster[:3].repeat(20, axis=0), originals[:9]])
    )
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 32)
    actual, expected = get_actual_and_expected(
        spark_at_scale, vectors, rng.choice(2, len(vectors), p=[0.9, 0.1])
    )
    assert actual == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0], 2),
        (15, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (16, [1e300, 2e300], 1),
        *[(17, [1e-300, 2e-300], 1)] * 2,
        (None, [1.0, 2.0], 1),
    ]
    assert collect_sorted_rows(
        embedding_duplicates(table(spark, rows, VECTOR_SCHEMA), 0.93)
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        (16, 2, 16, True),
        *[(17, 2, 16, False)] * 2,
        (None, 0, None, True),
    ]


def test_handles_empty_input(spark):
    assert embedding_duplicates(table(spark, [], VECTOR_SCHEMA), 0.93).isEmpty()
