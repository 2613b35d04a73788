"""Tests of stream restarts, replayed input and late-arriving data. Final results are checked in `test_job_results`."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratemill.plans.daily_rates import FILLED_SERIES
from ratemill.plans.harvest import REPORT
from ratemill.settings import BYTES_PER_BUCKET
from ratemill.streaming.outages import OUTAGES, FetchOutages
from ratemill.streaming.payloads import CurrencyPairs, LiveReport, QuoteLog
from ratemill.streaming.quotes import RATE_BOARD, FilledRates, RateBoard
from ratemill.workspace import run_concurrently
from tests.support import (
    day,
    write_landing_tables,
    payload,
    quote,
    collect_sorted_rows,
    spec,
    parse_timestamp,
    write_rows,
)

MONTH = day("2026-11-01")

# Late-arriving files keep their original modification time.
OLD_TIMESTAMP = parse_timestamp("2020-01-01").timestamp()


def answer(payload_id: int, currency: str, rate: float | str) -> dict:
    return payload(
        payload_id,
        "a",
        "2026-11-01",
        f'{{"Cur_OfficialRate": {rate}}}',
        currency=currency,
    )


def make_failed_payload(payload_id: int, minute: int, status: int | None = 500) -> dict:
    return payload(
        payload_id,
        "a",
        "2026-11-01",
        None,
        status=status,
        fetched_at=parse_timestamp(f"2026-12-01T00:{minute:02}"),
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that streams rows into a view, failing once after each batch is written to force a replay."""
    landing_dir = write_landing_tables(
        tmp_path / "landed", source_spec=[spec("a"), spec("csv", "wide_csv")]
    )
    input_dir = tmp_path / "inbox"

    def ingest_rows(view_class, *rows: dict):
        n_existing_files = len(list(input_dir.glob("*")))
        write_rows(
            input_dir / f"{n_existing_files}.parquet", view_class.landed_table, rows
        )
        if n_existing_files:
            os.utime(
                input_dir / f"{n_existing_files}.parquet",
                (OLD_TIMESTAMP, OLD_TIMESTAMP),
            )
        failing_view, restarted_view = (
            view_class(spark, landing_dir, str(tmp_path / "output")) for _ in range(2)
        )

        def process_batch_then_fail(batch_df, store):
            view_class.absorb(failing_view, batch_df, store)
            raise RuntimeError("stopped on purpose")

        failing_view.absorb = process_batch_then_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            failing_view.follow(input_dir).awaitTermination()
        restarted_view.follow(input_dir).awaitTermination()
        return restarted_view

    return ingest_rows


def test_quote_log_deduplicates_payloads(feed):
    unknown_source_payload = payload(9, "stranger", "2026-11-01", "")
    feed(QuoteLog, answer(2, "USD", 2), answer(2, "USD", 2), unknown_source_payload)
    log = feed(
        QuoteLog,
        answer(1, "USD", 1),
        answer(2, "USD", 2),
        answer(3, "EUR", "true"),
        unknown_source_payload,
    )
    assert collect_sorted_rows(log.read(), "payload_id", "rate") == [(1, 1.0), (2, 2.0)]
    assert collect_sorted_rows(log.quarantine.read(), "payload_id", "reason") == [
        (3, "missing_rate"),
        (9, "unknown_source"),
    ]


def test_live_report_is_updated_or_deleted_by_latest_payloads(feed):
    csv_body = "Date,EUR,USD\n02.11.2026,4,3\n"
    report = feed(
        LiveReport, answer(2, "USD", 2), payload(3, "csv", "2026-11-01", csv_body)
    )
    assert collect_sorted_rows(report.read()) == [
        ("a", MONTH, 1, 2.0, None),
        ("csv", MONTH, 1, 3.0, 4.0),
    ]
    report = feed(
        LiveReport,
        answer(1, "USD", 1),
        answer(4, "EUR", 5),
        payload(5, "csv", "2026-11-01", "Date"),
    )
    assert collect_sorted_rows(report.read()) == [("a", MONTH, 1, 2.0, 5.0)]


def test_currency_pair_is_pending_until_second_currency_arrives(feed):
    assert collect_sorted_rows(feed(CurrencyPairs, answer(2, "USD", 2)).read()) == [
        ("a", MONTH, 2, None, 2.0, None, "waiting")
    ]
    pairs = feed(CurrencyPairs, answer(1, "USD", 1), answer(3, "EUR", 3))
    assert collect_sorted_rows(pairs.read()) == [("a", MONTH, 2, 3, 2.0, 3.0, "paired")]


def test_late_failure_merges_two_outages(feed):
    assert collect_sorted_rows(
        feed(
            FetchOutages, make_failed_payload(1, 0), make_failed_payload(2, 20)
        ).read(),
        "n_failures",
    ) == [(1,), (1,)]
    outages = feed(
        FetchOutages, make_failed_payload(3, 10, status=None), make_failed_payload(1, 0)
    )
    assert collect_sorted_rows(outages.read()) == [
        (
            "a",
            parse_timestamp("2026-12-01T00:00"),
            parse_timestamp("2026-12-01T00:20"),
            3,
            1,
        )
    ]


def test_rate_board_upserts_corrections_by_date(feed):
    feed(
        RateBoard,
        quote(2, "a", "2026-11-01", 2),
        quote(3, "a", "2026-11-03", 9),
        quote(4, "a", "2026-10-31", 1),
    )
    stale_quote = quote(1, "a", "2026-11-01", 8)
    correction = quote(5, "a", "2026-11-03", 4)
    board = feed(RateBoard, stale_quote, correction, quote(6, "a", "2026-11-03", "-"))
    assert collect_sorted_rows(board.read()) == [
        ("a", "USD", day("2026-11-03"), 4.0, 5, 2.0, 3.0, 2)
    ]


def test_late_quotes_update_and_extend_forward_filled_series(feed):
    feed(FilledRates, quote(1, "a", "2026-11-01", 1), quote(2, "a", "2026-11-04", 4))
    filled_rates = feed(
        FilledRates, quote(3, "a", "2026-10-30", 9), quote(4, "a", "2026-11-02", 2)
    )
    assert [
        rate
        for _, rate in collect_sorted_rows(filled_rates.read(), "rate_date", "rate")
    ] == [9, 9, 1, 2, 2, 4]


def test_outage_extends_across_month_boundary(feed):
    def make_failure_at(payload_id: int, timestamp: str) -> dict:
        return make_failed_payload(payload_id, 0) | {
            "fetched_at": parse_timestamp(timestamp)
        }

    feed(
        FetchOutages,
        make_failure_at(1, "2026-11-30T23:55"),
        make_failure_at(2, "2026-11-30T23:34:59"),
        make_failure_at(3, "2026-12-01T00:15:01"),
    )
    outages = feed(
        FetchOutages,
        make_failure_at(4, "2026-12-01T00:05"),
        make_failure_at(5, "2026-11-30T23:45"),
    )
    assert [row[3] for row in collect_sorted_rows(outages.read())] == [1, 3, 1]


class LandingDataset:
    """A landing table stored as a directory, with Parquet files appended one at a time."""

    def __init__(self, landing_dir: Path, table: str, sources: list[str]):
        self.folder = str(landing_dir)
        self._table = table
        self._n_files = 0
        write_rows(
            landing_dir / "source_spec.parquet", "source_spec", map(spec, sources)
        )
        (landing_dir / f"{table}.parquet").mkdir()

    def deliver(self, rows: list[dict]) -> None:
        self._n_files += 1
        write_rows(
            Path(self.folder, f"{self._table}.parquet", f"{self._n_files}.parquet"),
            self._table,
            rows,
        )


def make_input_rows(
    view_class, ids: range, month: str = "2026-11", n_sources: int = 1
) -> list[dict]:
    row_keys = [(n, f"s{n % n_sources}", f"{month}-{n % 5 + 1:02}") for n in ids]
    if view_class.landed_table == "quote_archive":
        return [quote(n, source, date, n) for n, source, date in row_keys]
    overrides = {
        "status": 500 if view_class is FetchOutages else 200,
        "currency": "USD",
    }
    return [
        payload(
            n,
            source,
            date,
            f'{{"Cur_OfficialRate": {n}}}',
            fetched_at=parse_timestamp(f"{date}T01:{n % 60:02}"),
            **overrides,
        )
        for n, source, date in row_keys
    ]


def test_catch_up_after_failure_and_new_file_matches_single_run(spark, tmp_path):
    view_classes = [
        QuoteLog,
        LiveReport,
        CurrencyPairs,
        FetchOutages,
        RateBoard,
        FilledRates,
    ]
    run_concurrently(
        spark,
        *(
            partial(
                assert_catches_up, spark, tmp_path / view_class.__name__, view_class
            )
            for view_class in view_classes
        ),
    )


def assert_catches_up(spark, tmp_path: Path, view_class) -> None:
    dataset = LandingDataset(tmp_path / "landed", view_class.landed_table, ["s0"])
    output_dir = tmp_path / "output"
    dataset.deliver(make_input_rows(view_class, range(12)))
    failing_view = view_class(spark, dataset.folder, str(output_dir))
    batch_sizes = []

    def fail_on_second_batch(batch_df, store):
        view_class.absorb(failing_view, batch_df, store)
        batch_sizes.append(batch_df.count())
        assert len(batch_sizes) != 2, "stopped on purpose"

    failing_view.absorb = fail_on_second_batch
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_view.catch_up(batches=2)
    dataset.deliver(make_input_rows(view_class, range(10, 16)))
    resumed_rows = collect_sorted_rows(failing_view.catch_up(batches=1))
    assert resumed_rows == collect_sorted_rows(
        view_class(spark, dataset.folder).catch_up(batches=1)
    )
    assert 0 < batch_sizes[0] < 12 and sum(batch_sizes) - batch_sizes[1] == 18

    files_before = set(output_dir.rglob("*"))
    assert (
        collect_sorted_rows(
            view_class(spark, dataset.folder, str(output_dir)).catch_up()
        )
        == resumed_rows
    )
    assert set(output_dir.rglob("*")) == files_before


def test_single_row_batch_rewrites_one_bucket_of_initially_empty_store(spark, tmp_path):
    tables_by_view = {
        LiveReport: REPORT,
        FetchOutages: OUTAGES,
        RateBoard: RATE_BOARD,
        FilledRates: FILLED_SERIES,
    }
    cases = (
        (tmp_path / table.name, view_class, table)
        for view_class, table in tables_by_view.items()
    )
    run_concurrently(
        spark, *(partial(assert_rewrites_one_folder, spark, *case) for case in cases)
    )


def assert_rewrites_one_folder(spark, tmp_path: Path, view_class, table) -> None:
    session = spark.newSession()
    session.conf.set(BYTES_PER_BUCKET.key, 10_000)
    dataset = LandingDataset(
        tmp_path, view_class.landed_table, [f"s{n}" for n in range(1500)]
    )
    view = view_class(session, dataset.folder)
    assert view.catch_up().isEmpty()
    ids_by_month = {"2026-10": range(1500), "2026-11": range(1500, 3000)}
    dataset.deliver(
        [
            row
            for month, ids in ids_by_month.items()
            for row in make_input_rows(view_class, ids, month, 1500)
        ]
    )
    view.catch_up(batches=1)
    dirs_before = set(view.store[table].folders())

    dataset.deliver(make_input_rows(view_class, range(3001, 3002)))
    view.catch_up(batches=1)
    assert (
        len(dirs_before) > 3
        and len(dirs_before - set(view.store[table].folders())) == 1
    )
