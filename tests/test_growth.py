"""Tests for shuffle counts and partition sizes when a job's input is too large for a single task."""

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ratemill import settings
from ratemill.jobs import get_all_jobs
from tests.support import (
    assert_same_rows,
    day,
    write_landing_tables,
    payload,
    quote,
    spec,
    parse_timestamp,
)

TASK_BYTES = 2000


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write synthetic rates, including zeros and placeholders. Source `s0` is polled repeatedly to create skew."""
    sources = [f"s{n}" for n in range(12)]
    quotes = []
    payloads = []
    for n in range(60):
        date = day("2024-05-01") + dt.timedelta(days=9 * n)
        for source in sources + ["s0"] * 4:
            fetch_delay = dt.timedelta(
                days=200 * (len(quotes) % 7 == 0), seconds=len(quotes)
            )
            rate = {0: "-", 1: 0, 2: 700}.get(len(quotes) % 23, 7 + n // 8)
            quotes.append(
                quote(
                    len(quotes),
                    source,
                    date,
                    rate,
                    fetched_at=parse_timestamp(str(date)) + fetch_delay,
                )
            )
            quotes.append(
                quote(
                    len(quotes),
                    source,
                    date,
                    8,
                    currency="EUR",
                    fetched_at=parse_timestamp(str(date)),
                )
            )
    for n in range(60):
        date = day("2025-12-01") + dt.timedelta(days=n)
        for source, payload_date in [
            *((source, str(date)) for source in sources),
            *[("s0", "2026-01-05")] * 4,
        ]:
            body = f'{{"Cur_OfficialRate": 2.{len(payloads)}}}'
            payloads.append(
                payload(len(payloads), source, payload_date, body, currency="USD")
            )
    lookups = [
        {
            **row,
            "lookup_id": row["quote_id"],
            "value_date": row["rate_date"],
            "asked_at": parse_timestamp("2025-03-01"),
        }
        for row in quotes[::5]
    ]
    tables = {
        "quote_archive": quotes + quotes[::50],
        "rate_lookup": lookups,
        "raw_payload": payloads,
    }
    return write_landing_tables(
        tmp_path_factory.mktemp("growth"), source_spec=map(spec, sources), **tables
    )


@pytest.fixture
def large(spark):
    """Return a session configured to treat the test tables as large inputs."""
    session = spark.newSession()
    session.conf.set(settings.SMALL_INPUT_BYTES.key, 0)
    session.conf.set("spark.ratemill.bytesPerTask", TASK_BYTES)
    return session


def get_num_partitions(shuffle) -> int:
    return shuffle.outputPartitioning().numPartitions()


def find_shuffles(df: DataFrame) -> list:
    def collect_exchanges(plan) -> list:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
        return [plan] * (plan.nodeName() == "Exchange") + [
            node for child in children for node in collect_exchanges(child)
        ]

    plan = df._jdf.queryExecution().executedPlan()
    return collect_exchanges(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.fixture
def shuffles_with(large, folder, monkeypatch):
    """Return a function that runs a job and lists the shuffles in its writes and result that contain a column or field."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args) -> None:
        if writer._spark.conf.get("spark.ratemill.bytesPerTask", None) == str(
            TASK_BYTES
        ):
            shuffles.extend(find_shuffles(writer._df))
        original_write(writer, *args)

    def run(job_name: str, column: str) -> list:
        shuffles.extend(find_shuffles(get_all_jobs()[job_name](large, folder)))
        return [
            shuffle
            for shuffle in shuffles
            if re.search(rf"\b{column}:", shuffle.schema().catalogString())
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
    return run


def assert_same_when_skewed(job_name: str, spark, large, folder: str) -> None:
    large.conf.set(settings.SKEW_THRESHOLD_ROWS.key, 200)
    assert_same_rows(
        get_all_jobs()[job_name](large, folder), get_all_jobs()[job_name](spark, folder)
    )


def test_anomaly_scoring_shuffles_quotes_once(shuffles_with, spark, large, folder):
    assert len(shuffles_with("quote_anomaly_scores", "source")) == 1
    assert_same_when_skewed("quote_anomaly_scores", spark, large, folder)


def test_quote_sort_partition_count_scales_with_archive_size(
    shuffles_with, spark, large, folder
):
    (shuffle,) = shuffles_with("stale_rate_audit", "source")
    assert "Sort" not in shuffle.toString()
    assert (
        get_num_partitions(shuffle)
        >= Path(folder, "quote_archive.parquet").stat().st_size / TASK_BYTES
    )
    assert_same_when_skewed("stale_rate_audit", spark, large, folder)


def test_lookups_sort_archive_in_bounded_size_partitions(
    shuffles_with, spark, large, folder
):
    large.conf.set(settings.BROADCAST_BYTES.key, 0)
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    partition_counts = [
        get_num_partitions(shuffle)
        for shuffle in shuffles_with("known_at_rate_lookup", "rate_text")
    ]
    assert (
        min(partition_counts)
        >= Path(folder, "quote_archive.parquet").stat().st_size / TASK_BYTES
    )
    assert_same_when_skewed("known_at_rate_lookup", spark, large, folder)


def test_valid_quotes_are_deduplicated_in_write_shuffle(shuffles_with):
    shuffles = shuffles_with("normalize_quotes", "quote_id")
    (valid_quotes_shuffle,) = (
        shuffle for shuffle in shuffles if "NOT (verdict" not in shuffle.toString()
    )
    assert "source_bucket" in valid_quotes_shuffle.schema().fieldNames()


def test_upsert_merges_and_writes_each_batch_in_one_shuffle(shuffles_with):
    shuffles = shuffles_with("rate_store_upsert", "quote_id")
    assert sum("NOT (verdict" not in shuffle.toString() for shuffle in shuffles) == 3


def test_stream_shuffles_filled_rates_once_per_batch(shuffles_with, large):
    large.conf.set(settings.BROADCAST_BYTES.key, 0)
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffles = shuffles_with("stream_filled_rates", "month_start")
    assert len(shuffles) == 3


def test_backfill_partition_count_scales_with_input_size(shuffles_with, large):
    large.conf.set("spark.sql.shuffle.partitions", 2)
    assert (
        min(
            get_num_partitions(shuffle)
            for shuffle in shuffles_with("backfill_restart", "rate")
        )
        > 2
    )


def test_refresh_shuffles_filled_rates_once_per_write(
    shuffles_with, spark, large, folder
):
    shuffles = shuffles_with("filled_rates_refresh", "month_start")
    # The shuffle between the two writes is for the join that compares refilled days with their previous rates.
    assert [
        "source_bucket" in shuffle.schema().fieldNames() for shuffle in shuffles
    ] == [True, False, True]
    assert_same_when_skewed("filled_rates_refresh", spark, large, folder)
