"""Tests of hand-computed reports and of what the report jobs write, quarantine and preserve. All payloads are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemill import cli
from ratemill.plans import backfill, exports, releases, reports
from ratemill.plans.backfill import Backfill
from ratemill.plans.harvest import OUTCOMES, QUARANTINE, REPORT, UNANSWERED_REQUESTS
from ratemill.plans.spreadsheets import YEAR_TABLES
from ratemill.sources.landing import LandingZone, SchemaMismatchError
from ratemill.sources.store import Store
from tests.plain_model import SUMMARY_LABEL, get_reference_model
from tests.support import (
    assert_same_rows,
    parametrize_jobs,
    day,
    write_landing_tables,
    payload,
    collect_sorted_rows,
    spec,
    parse_timestamp,
)

NOVEMBER = day("2026-11-01")
DECEMBER = day("2026-12-01")
LINE_COLUMNS = ("line_no", "date_text", "usd_rate", "eur_rate")


def answer(
    payload_id: int, source: str, requested_date: str, currency: str, rate, **overrides
) -> dict:
    return payload(
        payload_id,
        source,
        requested_date,
        f'{{"Cur_OfficialRate": {rate}}}',
        currency=currency,
        **overrides,
    )


def list_report_files(output_dir: Path, month) -> set[Path]:
    return set((output_dir / REPORT.name).glob(f"*/month={month}/*/*.parquet"))


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    wide_csv = 'Дата,EUR,USD\n30.10.2026,"440,0","380,0"\n02.11.2026,,"381,5"\n04.11.2026,"442,0",-\n06.11.2026,443,383\n'
    quotes = [
        ("31.10", "EUR", 18),
        ("31.10", "USD", 16),
        ("02.11", "USD", 16.2),
        ("02.11", "USD", 16.4),
    ]
    quotes += [("04.11", "EUR", 18.4), ("05.11", "USD", 16.5)]
    long_csv = "".join(
        f"{date}.2026,Варент,{code},1,{rate}\n" for date, code, rate in quotes
    )
    grid = [
        [None, "US Dollar", None, "EURO"],
        [],
        ["x", *["End of Month", "Monthly Average"] * 2],
    ]
    grid += [["01.10.2026", "1", "2", "3", "-"], ["01.11.2026", "1", " ", "3", "4"]]
    shapes = {
        "wide": "wide_csv",
        "twice": "wide_csv",
        "long": "long_csv",
        "down": "long_csv",
        "closed": "daily_table",
    }
    shapes |= {
        "json": "json_rate",
        "silent": "json_rate",
        "grid": "monthly_grid",
        "narrow": "monthly_grid",
    }
    return write_landing_tables(
        tmp_path_factory.mktemp("landed"),
        source_spec=[spec(*source_and_shape) for source_and_shape in shapes.items()],
        raw_payload=[
            payload(
                1, "wide", "2026-11-01", wide_csv.encode("cp1251"), charset="cp1251"
            ),
            payload(
                2, "twice", "2026-11-01", "Date,EUR,USD\n02.11.2026,1,2\n2.11.2026,1,2"
            ),
            payload(3, "long", "2026-11-01", long_csv),
            payload(4, "down", "2026-11-01", long_csv, status=503),
            payload(5, "closed", "2026-11-02", "<h1>Closed today</h1>"),
            payload(6, "stranger", "2026-11-01", long_csv),
            answer(7, "json", "2026-11-01", "USD", 3),
            answer(8, "json", "2026-11-01", "EUR", 4),
            answer(9, "json", "2026-11-02", "USD", 5),
            answer(10, "json", "2026-11-02", "EUR", 6, status=None),
            answer(11, "json", "2026-12-01", "USD", 7),
        ],
        sheet_grid=[
            {
                "source": source,
                "fetched_at": parse_timestamp("2026-12-01"),
                "row_no": n,
                "cells": cells[:width],
            }
            for source, width in {"grid": 5, "narrow": 4}.items()
            for n, cells in enumerate(grid)
        ],
    )


@pytest.fixture(scope="module")
def november(spark, landed, tmp_path_factory) -> Store:
    store = Store.open(spark, tmp_path_factory.mktemp("november"))
    reports.monthly_run(spark, landed, store.root.path, as_of=day("2026-12-31"))
    return store


def test_wide_csv_forward_fills_raw_text_so_placeholders_propagate_nulls(november):
    rates = [
        (380.0, 440.0),
        (381.5, 440.0),
        (381.5, 440.0),
        (None, 442.0),
        (None, 442.0),
        (383.0, 443.0),
    ]
    expected = [(n, f"0{n}.11.2026", *pair) for n, pair in enumerate(rates, 1)] + [
        (7, SUMMARY_LABEL, 381.5, 2647 / 6)
    ]
    assert_same_rows(
        november[REPORT].read_source("wide").select(*LINE_COLUMNS), expected
    )


def test_long_csv_averages_duplicates_and_drops_first_and_last_dates(november):
    rates = [(16.0, 18.0), (16.3, 18.0), (16.3, 18.0), (16.3, 18.4)]
    expected = [(n, f"0{n}.11.2026", *pair) for n, pair in enumerate(rates, 1)] + [
        (5, SUMMARY_LABEL, 16.225, 18.1)
    ]
    assert_same_rows(
        november[REPORT].read_source("long").select(*LINE_COLUMNS), expected
    )


def test_failed_fetch_yields_null_without_shifting_other_rates(november):
    expected = [
        (1, "01.11.2026", 3.0, 4.0),
        (2, "02.11.2026", 5.0, None),
        (3, SUMMARY_LABEL, 4.0, 4.0),
    ]
    assert_same_rows(
        november[REPORT].read_source("json").select(*LINE_COLUMNS), expected
    )


def test_every_source_has_an_outcome(november):
    assert dict(
        collect_sorted_rows(november[OUTCOMES].read(), "source", "outcome")
    ) == {
        "wide": "ok",
        "long": "ok",
        "json": "partial",
        "twice": "rejected",
        "down": "failed",
        "closed": "unreadable",
        "silent": "not_landed",
        "stranger": "unknown_source",
    }


def test_records_quarantined_entries_and_failed_requests(november):
    assert collect_sorted_rows(
        november[QUARANTINE].read(),
        "payload_id",
        "entry_no",
        "currency",
        "reason",
        "rate_text",
    ) == [
        (1, 2, "EUR", "missing_rate", None),
        (1, 3, "USD", "bad_number", "-"),
        (5, -1, "BOTH", "no_entries", None),
        (6, -1, "BOTH", "unknown_source", None),
    ]
    failed_requests = collect_sorted_rows(
        november[UNANSWERED_REQUESTS].read(), "source", "currency", "last_status"
    )
    assert failed_requests == [("down", None, 503), ("json", "EUR", None)]


def test_spreadsheet_sources_are_written_to_a_separate_table(november):
    averages = collect_sorted_rows(
        november[YEAR_TABLES].read(),
        "source",
        "period_text",
        "usd_average",
        "eur_average",
    )
    assert averages == [("grid", "01.10.2026", 2.0, None)]
    missing_columns = collect_sorted_rows(
        november.load("lacking_columns"), "source", "lacking_columns"
    )
    assert missing_columns == [("narrow", ["EURO - Monthly Average"])]


def test_stored_run_is_exported_as_workbooks(spark, november, tmp_path):
    sheets_df = exports.monthly_workbooks(
        spark, november.root.path, str(tmp_path), as_of=DECEMBER
    )
    assert collect_sorted_rows(sheets_df, "source", "sheet_name", "n_lines") == [
        ("grid", "Курс за год", 1),
        ("json", "November, 2026", 3),
        ("long", "November, 2026", 5),
        ("wide", "November, 2026", 7),
    ]


@parametrize_jobs("run_outcomes")
def test_outcomes_account_for_every_entry(result, tables):
    assert sum(result["n_readable"].to_pylist()) == len(
        list(get_reference_model(tables).extract_quotes())
    )
    assert sum(result["n_quarantined"].to_pylist()) == len(
        list(get_reference_model(tables).quarantine_entries())
    )
    assert sum(result["n_outside_month"].to_pylist()) == sum(
        not row[-1] for row in get_reference_model(tables).extract_quotes()
    )
    reported_keys = {key[:2] for key in get_reference_model(tables).reports}
    for *key, outcome in collect_sorted_rows(
        result, "source", "month_start", "outcome"
    ):
        assert outcome == "unreadable" or (tuple(key) in reported_keys) == (
            outcome in ("ok", "partial", "mostly_unusable")
        )


def listing(*dates: str, rate: int = 3) -> str:
    return "".join(
        f"<tr><td>{date}</td><td>1</td><td>{rate}</td><td>1</td><td>4</td></tr>"
        for date in dates
    )


def test_month_with_few_or_no_usable_days_is_not_ok(spark, tmp_path):
    pages = {
        "swapped": listing("11.11.2026", "11.12.2026", "11.13.2026"),
        "stale": listing("30.10.2026"),
    }
    landing_dir = write_landing_tables(
        tmp_path,
        source_spec=[spec(source, "range_table") for source in pages],
        raw_payload=[
            payload(n, source, "2026-11-01", page)
            for n, (source, page) in enumerate(pages.items())
        ],
    )
    outcomes = collect_sorted_rows(
        reports.run_outcomes(spark, landing_dir), "source", "outcome", "n_outside_month"
    )
    assert outcomes == [("stale", "no_report", 2), ("swapped", "mostly_unusable", 2)]


def test_date_window_report_is_stored_separately_and_sources_are_independent(
    spark, landed, tmp_path
):
    store = Store.open(spark, tmp_path)
    date_range = (day("2026-11-02"), day("2026-11-03"))
    monthly_rows = collect_sorted_rows(
        reports.wide_csv_report(spark, landed, store.root.path)
    )
    single_source_df = reports.date_window_report(
        spark, landed, store.root.path, *date_range, sources=["wide"]
    )
    assert collect_sorted_rows(single_source_df, *LINE_COLUMNS[1:]) == [
        (text, 381.5, 440) for text in ("02.11.2026", "03.11.2026", SUMMARY_LABEL)
    ]
    all_sources_df = reports.date_window_report(
        spark, landed, store.root.path, *date_range
    )
    assert_same_rows(all_sources_df.filter("source = 'wide'"), single_source_df)
    assert (
        collect_sorted_rows(
            store[REPORT].read(), "source", "month_start", *LINE_COLUMNS
        )
        == monthly_rows
    )
    assert ("down", "failed") in collect_sorted_rows(
        store[reports.window_table(OUTCOMES, *date_range)].read(), "source", "outcome"
    )


def test_held_month_does_not_overwrite_published_version(spark, tmp_path):
    store = Store.open(spark, tmp_path / "output")
    valid_page = listing("02.11.2026")
    for n, page in enumerate(
        [valid_page, valid_page + listing("03.11.2026", rate=300)]
    ):
        payloads = [payload(1, "a", "2026-11-01", page)]
        landing_dir = write_landing_tables(
            tmp_path / f"{n}",
            source_spec=[spec("a", "range_table")],
            raw_payload=payloads,
        )
        checks_df = releases.report_release_gate(spark, landing_dir, store.root.path)
    assert collect_sorted_rows(checks_df) == [
        ("a", NOVEMBER, 2, False, False, True, False, None, None)
    ]
    assert collect_sorted_rows(store[releases.PUBLISHED].read(), *LINE_COLUMNS) == [
        (1, "02.11.2026", 3, 4),
        (2, SUMMARY_LABEL, 3, 4),
    ]
    assert (
        collect_sorted_rows(store[releases.HELD].read(), "reasons")
        == [(["implausible"],)] * 3
    )


def test_date_format_correction_clears_quarantine_and_is_idempotent(spark, tmp_path):
    payloads = [
        payload(1, "a", "2026-11-01", listing("11/02/2026", "11/11/2026", "11/23/2026"))
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        source_spec=[spec("a", "range_table", date_format="dd/MM/yyyy")],
        raw_payload=payloads,
    )
    store = Store.open(spark, tmp_path / "output")
    changes_df = releases.quarantine_replay(spark, landing_dir, store.root.path)
    assert collect_sorted_rows(changes_df) == [
        ("a", NOVEMBER, "MM/dd/yyyy", 2, 0, 1, 3, 3, 4)
    ]
    report_rows = collect_sorted_rows(store[REPORT].read())
    assert collect_sorted_rows(
        releases.correct_date_formats(spark, landing_dir, store.root.path)
    ) == [("a", "dd/MM/yyyy", "MM/dd/yyyy")]
    assert (
        collect_sorted_rows(store[REPORT].read()) == report_rows
        and store[QUARANTINE].read().isEmpty()
    )


def test_monthly_run_overwrites_only_its_month_partition(
    spark, landed, november, tmp_path
):
    cli.main(
        ["monthly_run", landed, "--output-dir", str(tmp_path), "--as-of", "2027-01-15"]
    )
    december_files = list_report_files(tmp_path, DECEMBER)
    for _ in range(2):
        rerun_df = reports.monthly_run(spark, landed, str(tmp_path), as_of=DECEMBER)
        assert_same_rows(rerun_df, november[REPORT].read().select(rerun_df.columns))
    assert december_files and list_report_files(tmp_path, DECEMBER) == december_files


def test_monthly_run_raises_on_input_schema_mismatch(spark, tmp_path):
    landing_dir = write_landing_tables(tmp_path)
    pq.write_table(pa.table({"payload_id": ["one"]}), tmp_path / "raw_payload.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="raw_payload.payload_id is string, not bigint.*body is missing",
    ):
        reports.monthly_run(spark, landing_dir)


def test_reports_of_different_shapes_share_a_store(spark, landed, tmp_path):
    reports.wide_csv_report(spark, landed, str(tmp_path))
    assert set(
        collect_sorted_rows(
            reports.long_csv_report(spark, landed, str(tmp_path)), "source"
        )
    ) == {("long",)}
    assert set(
        collect_sorted_rows(Store.open(spark, tmp_path)[REPORT].read(), "source")
    ) == {("long",), ("wide",)}


def test_single_source_can_be_rebuilt_for_a_month_range(spark, landed, november):
    report_df = reports.source_report(
        spark, landed, None, "json", day("2026-10-15"), day("2026-11-01")
    )
    assert_same_rows(
        report_df, november[REPORT].read_source("json").select(report_df.columns)
    )


def test_interrupted_backfill_hides_uncommitted_month_and_resumes(
    spark, landed, tmp_path, monkeypatch
):
    landing = LandingZone(spark, landed)
    store = Store.open(spark, tmp_path)
    write_tables = backfill.write_tables

    def write_then_interrupt_in_december(*args):
        write_tables(*args)
        if list_report_files(tmp_path, DECEMBER):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "MONTHS_PER_STEP", 1)
        patch.setattr(backfill, "write_tables", write_then_interrupt_in_december)
        Backfill(store).attempt(landing.payloads, landing.specs)
    assert list_report_files(tmp_path, DECEMBER)
    for visible_df in (
        Backfill(store).read(),
        store[REPORT].read(),
        store[REPORT].read_source("json"),
        store[OUTCOMES].read(),
    ):
        assert set(collect_sorted_rows(visible_df, "month_start")) == {(NOVEMBER,)}
    assert exports.monthly_workbooks(
        spark, str(tmp_path), None, as_of=day("2027-01-01")
    ).isEmpty()

    november_files = list_report_files(tmp_path, NOVEMBER)
    resumed_rows = collect_sorted_rows(
        backfill.resume_backfill(spark, landed, str(tmp_path))
    )
    assert Backfill(store).finished() == {NOVEMBER: 1, DECEMBER: 2}
    december_rows = [row[3:] for row in resumed_rows if row[1] == DECEMBER]
    assert december_rows == [
        ("01.12.2026", 7.0, None, 2),
        (SUMMARY_LABEL, 7.0, None, 2),
    ]
    assert (
        collect_sorted_rows(backfill.resume_backfill(spark, landed, str(tmp_path)))
        == resumed_rows
    )
    assert list_report_files(tmp_path, NOVEMBER) == november_files


def test_late_payloads_replace_or_remove_their_source_months(spark, tmp_path):
    late_overrides = {"fetched_at": parse_timestamp("2027-02-02")}
    landing_dir = write_landing_tables(
        tmp_path / "landed",
        source_spec=[spec("kept"), spec("corrected"), spec("withdrawn", "range_table")],
        raw_payload=[
            answer(1, "kept", "2026-11-01", "USD", 1),
            answer(2, "kept", "2026-11-01", "USD", 9, status=500, **late_overrides),
            answer(3, "corrected", "2026-11-01", "USD", 1),
            answer(4, "corrected", "2026-11-01", "USD", 2, **late_overrides),
            payload(5, "withdrawn", "2026-11-01", listing("02.11.2026")),
            payload(6, "withdrawn", "2026-11-01", "<h1>Moved</h1>", **late_overrides),
        ],
    )
    job_args = (
        spark,
        landing_dir,
        str(tmp_path / "output"),
        late_overrides["fetched_at"],
    )
    for job in (backfill.report_rerun_overwrite, backfill.rebuild_late_months):
        rows = collect_sorted_rows(job(*job_args), "source", "load_no", "usd_rate")
        assert rows == [("corrected", 2, 2.0)] * 2 + [("kept", 1, 1.0)] * 2
