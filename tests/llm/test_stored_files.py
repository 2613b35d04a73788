"""Test that the file count of intermediate tables scales with data size. All texts are synthetic."""

import random

import pytest

from ratemill.llm import line_dedup, steps
from ratemill.llm.union_find import union_find
from ratemill.operators.skew import estimate_input_bytes
from tests.llm.support import table, random_words
from tests.support import collect_sorted_rows


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def finely_shuffled(spark, cores):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_sketches_avoid_one_file_per_shuffle_partition(finely_shuffled, cores):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, rng.randint(1, 60))) for _ in range(100 * cores)
    ]
    lines_df = table(finely_shuffled, enumerate(texts)).selectExpr(
        "doc_id AS id", "text", "length(text) AS length"
    )
    sketches_df = line_dedup._compute_sketches(
        steps.store(lines_df), line_dedup.LineSimilarity()
    )
    assert sorted(row.id for row in sketches_df.collect()) == list(range(len(texts)))
    # Each of the two passes writes an intermediate table.
    assert len(sketches_df.inputFiles()) <= 2 * cores


def test_union_find_avoids_one_file_per_shuffle_partition(finely_shuffled, cores):
    components_df = union_find(
        finely_shuffled.range(1, 100 * cores).selectExpr("id", "0L AS other")
    )
    assert set(collect_sorted_rows(components_df)) == {
        (node, 0) for node in range(1, 100 * cores)
    }
    assert len(components_df.inputFiles()) <= cores


def test_output_partition_count_scales_with_input_size(
    finely_shuffled, cores, monkeypatch
):
    def count_by_key(n_rows: int):
        return (
            finely_shuffled.range(n_rows)
            .selectExpr("id % 1000 AS key")
            .groupBy("key")
            .count()
        )

    monkeypatch.setattr(
        steps, "BYTES_PER_WRITER", estimate_input_bytes(count_by_key(1000))
    )
    partition_counts = [
        steps.compact_partitions(count_by_key(1000 * scale)).rdd.getNumPartitions()
        for scale in (1, 2 * cores, 4 * cores)
    ]
    assert partition_counts == [cores, 2 * cores, 4 * cores]


def test_preserves_partition_count_when_input_size_is_unknown(finely_shuffled, cores):
    unknown_size_df = finely_shuffled.createDataFrame(
        finely_shuffled.sparkContext.parallelize([(1,)], 3 * cores), "id long"
    )
    assert steps.compact_partitions(unknown_size_df).rdd.getNumPartitions() == 3 * cores
