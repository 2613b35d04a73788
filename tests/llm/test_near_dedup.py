"""Test the theoretical properties of sketches and check near-duplicate groups by brute force. Texts are synthetic."""

import random

import numpy as np
import pytest

from ratemill.llm import queries, set_sketch, similar_sets
from ratemill.llm.near_dedup import near_duplicates
from ratemill.llm.steps import join_skewed
from ratemill.llm.union_find import union_find
from ratemill.settings import BROADCAST_BYTES
from tests.llm.support import (
    replace_random_words,
    jaccard_groups,
    reference_connected_components,
    read_sample_rows,
    table,
    random_words,
)
from tests.support import collect_sorted_rows


def brute_force_duplicates(rows: list[tuple], percent: int) -> list[tuple]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    shingle_sets = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, words in words_by_doc.items()
    }
    shingle_sets = {
        doc_id: set(map(hash, shingles)) for doc_id, shingles in shingle_sets.items()
    }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in jaccard_groups(shingle_sets, percent).items()
    )


def build_sketches(sets: np.ndarray) -> np.ndarray:
    return set_sketch.sketch(sets.ravel(), np.full(len(sets), sets.shape[1]))


@pytest.mark.parametrize("size", [9, 90, 1800])
def test_sketches_merge_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        0, 2**64, (400, 2 * size), np.uint64
    )
    first = build_sketches(elements[:, :size])
    sizes = np.full(400, size)
    for shift, similarity in (size // 9, 0.8), (2 * size // 3, 0.2):
        second = build_sketches(elements[:, shift : shift + size])
        assert np.array_equal(
            set_sketch.merge(first, second), build_sketches(elements[:, : shift + size])
        )
        comparison = set_sketch.SketchComparison(first, second, sizes, sizes)
        assert comparison.estimate().mean() == pytest.approx(similarity, abs=0.01)
        grid = np.linspace(0.01, 0.99, 99)
        grid_mle = grid[
            np.argmax([comparison.log_likelihood(value) for value in grid], axis=0)
        ]
        assert np.abs(grid_mle - comparison.estimate()).max() <= 0.01
        assert (comparison.may_reach(0.8) == (similarity == 0.8)).all()


def test_duplicate_groups_match_brute_force(spark_at_scale, plans, monkeypatch):
    rng = random.Random(1)
    base = random_words(rng, 150)
    shared_prefix = random_words(rng, 100)
    edit_chain = [random_words(rng, 120)]
    long_text = random_words(rng, 300_000)
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(200)),
        *[random_words(rng, 50)] * 150,
    ]
    texts += [shared_prefix + random_words(rng, rng.randint(1, 30)) for _ in range(80)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 20),
        long_text[:200_000] + random_words(rng, 100_000),
    ]
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 19 is just below it.
    texts += [
        at_threshold := random_words(rng, 24),
        at_threshold[:21],
        below_threshold := random_words(rng, 23),
        below_threshold[:20],
    ]
    rng.shuffle(texts)
    rows = [(i - 100, " ".join(text)) for i, text in enumerate(texts)]

    monkeypatch.setattr(similar_sets, "TILE_SIDE", 16)
    assert collect_sorted_rows(
        near_duplicates(table(spark_at_scale, rows), percent=85)
    ) == brute_force_duplicates(rows, 85)
    assert not plans.mention("Cartesian", "NestedLoop")


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_duplicates(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 85
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, sample_dir))
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\x0b\tB "),
        (5, "a\x0b\tB "),
        (None, "a b"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
        (9, "x " * 50),
        (10, "x " * 5),
        (11, "x " * 4),
    ]
    assert collect_sorted_rows(near_duplicates(table(spark, rows))) == [
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 1, 4, True),
        *[(5, 1, 4, False)] * 2,
        *((doc_id, 1, doc_id, True) for doc_id in (6, 7, 8, 9)),
        (10, 1, 9, False),
        (11, 1, 11, True),
        (None, 1, None, True),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(table(spark, [])).isEmpty()


def test_union_find_converges_on_long_paths_in_few_iterations(spark, plans):
    rng = random.Random(3)
    path = rng.sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(1000, 2000)),
        *((2999, n) for n in range(2500, 3000)),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = union_find(spark.createDataFrame(edges, "a long, b long"))
    assert dict(collect_sorted_rows(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }
    assert len(plans) <= 14


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 = 0, id, 0) AS key"
    )
    joined_df = (
        join_skewed(facts_df, facts_df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("id", "count")
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
