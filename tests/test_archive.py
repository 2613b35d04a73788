"""Tests for which rows the quote archive jobs write, quarantine and leave unchanged."""

from pathlib import Path

from ratemill.plans import archive, archive_audits, daily_rates, fetching
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store
from tests.support import (
    day,
    write_landing_tables,
    quote,
    collect_sorted_rows,
    spec,
    parse_timestamp,
)


def test_merge_quotes_is_idempotent_and_order_independent(spark, tmp_path):
    batches = {
        1: [quote(1, "a", "2026-01-05", "1,0"), quote(2, "a", "2026-02-05", "2,0")],
        2: [
            quote(3, "a", "2026-01-05", "1,1"),
            quote(4, "a", "2026-02-05", "-"),
            quote(5, "b", "2026-01-05", "9"),
        ],
    }
    landing_dirs = {
        n: write_landing_tables(
            tmp_path / f"{n}", source_spec=[spec("a")], quote_archive=batches[n]
        )
        for n in batches
    }
    for order in ("12", "212"):
        store = Store.open(spark, tmp_path / f"in-order-{order}")
        for load_no in map(int, order):
            rates_df = archive.merge_quotes(
                spark, landing_dirs[load_no], store.root.path, load_no
            )
        assert collect_sorted_rows(rates_df, "quote_id", "load_no", "rate") == [
            (2, 1, 2.0),
            (3, 2, 1.1),
        ]
        quarantined_rows = collect_sorted_rows(
            store.load("delivery_quarantine"), "quote_id", "rate_text", "verdict"
        )
        assert quarantined_rows == [(4, "-", "bad_number"), (5, "9", "unknown_source")]


def test_invalid_quotes_are_quarantined_with_raw_text(spark, tmp_path):
    quotes = [
        quote(1, "a", "2026-01-05", "1,5"),
        quote(2, "a", "2026-01-05", "1 5"),
        quote(3, "b", "2026-01-05", "2"),
    ]
    quotes += [quote(4, "a", "2026-01-05", "3") | {"rate_date": None}] * 2
    landing_dir = write_landing_tables(
        tmp_path, source_spec=[spec("a")], quote_archive=quotes
    )
    store = Store.open(spark, tmp_path / "output")

    archive.normalize_quotes(spark, landing_dir, store.root.path)
    assert collect_sorted_rows(
        store[archive.USABLE_QUOTES].read(), "quote_id", "rate"
    ) == [(1, 1.5)]
    assert collect_sorted_rows(
        store.load("quote_quarantine"), "quote_id", "rate_text"
    ) == [(2, "1 5"), (3, "2"), (4, "3")]

    archive.archive_monthly_report(spark, landing_dir, store.root.path)
    assert collect_sorted_rows(store.load("unplaced_quotes"), "quote_id", "reason") == [
        (3, "unknown_source"),
        (4, "no_date"),
    ]


def test_late_correction_updates_only_affected_days_of_filled_series(spark, tmp_path):
    late_arrival = {"fetched_at": parse_timestamp("2027-01-01")}
    quotes = [
        quote(1, "a", "2026-01-31", 1),
        quote(2, "a", "2026-02-01", 2),
        quote(3, "a", "2026-02-03", 3),
    ]
    quotes += [
        quote(4, "b", "2026-02-01", 7),
        quote(5, "a", "2026-02-01", 2.5, **late_arrival),
    ]
    quotes += [
        quote(6, "a", "2026-02-03", 3, **late_arrival),
        quote(7, "a", "2026-02-05", 4, **late_arrival),
    ]
    landing_dir = write_landing_tables(
        tmp_path, source_spec=[spec("a"), spec("b")], quote_archive=quotes
    )
    landing = LandingZone(spark, landing_dir)
    store = Store.open(spark, tmp_path / "output")

    changes_df = daily_rates.filled_rates_refresh(
        spark, landing_dir, store.root.path, late_arrival["fetched_at"]
    )
    assert collect_sorted_rows(
        changes_df, "rate_date", "change", "old_rate", "new_rate"
    ) == [
        (day("2026-02-01"), "update", 2.0, 2.5),
        (day("2026-02-02"), "update", 2.0, 2.5),
        (day("2026-02-04"), "insert", None, 3.0),
        (day("2026-02-05"), "insert", None, 4.0),
    ]
    table = store[daily_rates.FILLED_SERIES]
    assert [
        row[-1]
        for row in collect_sorted_rows(table.read(), "source", "rate_date", "rate")
    ] == [1, 2.5, 2.5, 3, 3, 4, 7]

    files_before = set(Path(table.location.path).rglob("*.parquet"))
    assert daily_rates.refresh_filled_series(
        store, landing.quotes, landing.specs
    ).isEmpty()
    assert set(Path(table.location.path).rglob("*.parquet")) == files_before


def test_stale_rate_audit_flags_unchanged_rates_but_not_pegs_or_weekends(
    spark, tmp_path
):
    eur_rates = [1, 2, 2, 2, 3, 4, 4, 4, 4, 2]
    quotes = [quote(n, "a", f"2026-01-{n:02}", 7) for n in range(1, 11)]
    quotes += [
        quote(20 + n, "a", f"2026-01-{n:02}", rate, currency="EUR")
        for n, rate in enumerate(eur_rates, 1)
    ]
    stale_df = archive_audits.stale_rate_audit(
        spark,
        write_landing_tables(tmp_path, source_spec=[spec("a")], quote_archive=quotes),
    )
    assert collect_sorted_rows(stale_df) == [
        ("a", day("2026-01-06"), day("2026-01-09"), 4, 7.0, 4.0)
    ]


def test_runs_of_unknown_sources_are_reported(spark, tmp_path):
    runs = [
        {"run_id": n, "source": source, "as_of": parse_timestamp("2026-03-01")}
        for n, source in enumerate("aab")
    ]
    source_spec = spec(
        "a",
        "wide_csv",
        pad_days=4,
        request_format="d/M/yyyy",
        url_template="x?{from}-{to}&{currency}",
    )
    landing_dir = write_landing_tables(
        tmp_path, source_spec=[source_spec], run_request=runs
    )
    store = Store.open(spark, tmp_path / "output")
    assert collect_sorted_rows(
        fetching.request_manifest(spark, landing_dir, store.root.path), "url"
    ) == [("x?28/1/2026-4/3/2026&BOTH",)]
    assert collect_sorted_rows(
        store.load("runs_of_unknown_sources"), "run_id", "source"
    ) == [(2, "b")]


def test_rate_change_on_single_currency_day_ends_stale_period(spark, tmp_path):
    quotes = []
    for source, usd_rates in {"moved": [7, 7, 9, 7, 7], "frozen": [7] * 5}.items():
        for n, rate in enumerate(usd_rates, 1):
            quotes.append(quote(len(quotes), source, f"2026-01-0{n}", rate))
            quotes += [
                quote(len(quotes), source, f"2026-01-0{n}", 8, currency="EUR")
            ] * (n != 3)
    landing_dir = write_landing_tables(
        tmp_path, source_spec=[spec("moved"), spec("frozen")], quote_archive=quotes
    )
    assert collect_sorted_rows(
        archive_audits.stale_rate_audit(spark, landing_dir), "source", "n_days"
    ) == [("frozen", 4)]
