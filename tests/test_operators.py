"""Tests for the skew-aware operators that replace windows, joins and sorts when one group may be very large."""

import itertools
import statistics
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from ratemill import settings
from ratemill.operators.components import connected_components
from ratemill.operators.medians import with_daily_median
from ratemill.operators.ordering import (
    LastNonNull,
    WindowSum,
    with_window_columns,
    before,
    row_number,
    whole,
)
from ratemill.operators.skew import build_skew_condition, skew_aware_join
from tests.support import assert_same_rows, day, collect_sorted_rows


@pytest.fixture
def lopsided(spark_at_scale):
    """Return a skewed DataFrame of 3000 rows: a third have key 0 and about a tenth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 1500)
    value = when(col("id") % 700 < 5, col("id"))
    return spark_at_scale.range(3000).withColumns({"key": key, "value": value})


def test_blockwise_window_matches_regular_window(lopsided):
    value = col("value")
    columns = {
        "n": row_number(),
        "past": WindowSum(value, before),
        "total": WindowSum(value, whole),
    }
    columns |= {"latest": LastNonNull(value), "previous": LastNonNull(value, before)}
    blockwise_df = with_window_columns(
        lopsided, ["key"], ["id"], build_skew_condition(lopsided, ["key"]), **columns
    )
    assert_same_rows(
        blockwise_df, with_window_columns(lopsided, ["key"], ["id"], None, **columns)
    )


def test_only_large_groups_are_flagged_as_skewed(spark, lopsided):
    assert collect_sorted_rows(
        lopsided.filter(build_skew_condition(lopsided, ["key"]))
        .select("key")
        .distinct()
    ) == [(0,), (None,)]
    assert build_skew_condition(spark.range(1000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark_at_scale, lopsided, how):
    lookup_df = spark_at_scale.range(0, 1000, 2).select(
        col("id").alias("key"), (col("id") + 1).alias("found")
    )
    salted_df = skew_aware_join(lopsided, lookup_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))


def test_salting_spreads_skewed_key_across_partitions(spark_at_scale, lopsided):
    joined_df = skew_aware_join(
        lopsided, spark_at_scale.range(1000).toDF("key"), ["key"], ["id"]
    )
    key_partitions = collect_sorted_rows(joined_df.select("key", spark_partition_id()))
    assert {partition_id for key, partition_id in key_partitions if key == 0} == {
        0,
        1,
        2,
    }


def test_only_small_tables_are_broadcast(spark, capsys):
    session = spark.newSession()
    for threshold_key in (
        settings.BROADCAST_BYTES.key,
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        session.conf.set(threshold_key, 1000)
    for n_rows, is_shuffled in ((10, False), (1000, True)):
        skew_aware_join(
            session.range(5000), session.range(n_rows), ["id"], ["id"]
        ).explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) is is_shuffled


def test_daily_medians_are_exact(spark):
    rng = Random(1)
    daily_values = [
        [rng.gauss(1, 0.01) for _ in range(size)]
        for size in (1, 2, 3, 4, 1999, 2000, 2001, 150_000, 150_001)
    ]
    daily_values += [
        [1.0] * 40_000 + [2.0] * 40_000,
        [float(rng.randrange(5)) for _ in range(70_001)],
    ]
    dates = [day(f"2026-01-{n + 1:02}") for n in range(len(daily_values))]
    table = pa.table(
        {
            "rate_date": [d for d, values in zip(dates, daily_values) for _ in values],
            "x": sum(daily_values, []),
        }
    )
    medians_df = (
        with_daily_median(spark.createDataFrame(table).repartition(7), "x")
        .drop("x")
        .distinct()
    )
    assert collect_sorted_rows(medians_df) == [
        (d, len(values), statistics.median(values))
        for d, values in zip(dates, daily_values)
    ]


def test_connected_components_of_long_chains_and_large_stars(spark_at_scale):
    nodes = Random(1).sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:350]
    ring = sorted(nodes[350:])
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise([*ring, ring[0]]),
    ]
    edges_df = spark_at_scale.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)
