"""Read and write tests for XLSX workbooks and CSV files. All corrupt files are synthetic."""

import csv
import datetime as dt
import io
from pathlib import Path
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ratemill.folders import Location
from ratemill.plans import backfill, exports, ingest, reports, spreadsheets
from ratemill.plans.harvest import OUTCOMES, REPORT
from ratemill.sources import workbooks, xlsx
from ratemill.sources.files import FILES_DIR, MANIFEST_NAME, read_files, replacing
from ratemill.sources.landing import LandingZone
from ratemill.sources.sheets import SHEET_COLUMNS, read_sheet, write_sheets
from ratemill.sources.store import Store
from tests.plain_model import SUMMARY_LABEL
from tests.plain_sheets import parse_year_rows
from tests.support import (
    assert_same_rows,
    parametrize_jobs,
    day,
    write_landing_tables,
    read_landing_rows,
    payload,
    collect_sorted_rows,
    spec,
    parse_timestamp,
)

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LONG_NAME = "Банк " * 60
HEADER = [
    [None, "US Dollar", None, "EURO"],
    [],
    ["x", *["End of Month", "Monthly Average"] * 2],
]


def workbook(*lines: tuple[int, list], **extra_parts: str) -> bytes:
    """Build an XLSX file with no cell references, storing dates as date-formatted serial numbers."""

    def render_cell(value) -> str:
        if isinstance(value, dt.date):
            return f'<c s="1"><v>{(value - dt.date(1899, 12, 30)).days}.75</v></c>'
        if isinstance(value, str):
            return (
                '<c t="e"><v>#N/A</v></c>'
                if value == "#N/A"
                else f'<c t="inlineStr"><is><t>{value}</t></is></c>'
            )
        return "<c/>" if value is None else f"<c><f>A1</f><v>{value}</v></c>"

    rows = (
        f'<row r="{line_no}">{"".join(map(render_cell, cells))}</row>'.encode()
        for line_no, cells in lines
    )
    original_buffer = io.BytesIO()
    patched_buffer = io.BytesIO()
    xlsx.write_workbook(original_buffer, [("Figures", rows)])
    styles = f'<styleSheet {MAIN_XMLNS}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    with ZipFile(original_buffer) as original, ZipFile(patched_buffer, "w") as package:
        parts = {path: original.read(path) for path in original.namelist()}
        for path, content in (parts | {"xl/styles.xml": styles} | extra_parts).items():
            package.writestr(path, content)
    return patched_buffer.getvalue()


def read_sheet_lines(content: bytes, sheet_index: int = 0) -> list[tuple]:
    return [line[:2] for line in xlsx.read_sheet(content, sheet_index)]


@settings(deadline=None, database=None, derandomize=True, max_examples=8)
@given(
    st.lists(
        st.lists(st.none() | st.text() | st.just("_x0041_"), max_size=60),
        min_size=12,
        max_size=20,
    )
)
def test_arbitrary_cells_round_trip(spark, tmp_path_factory, generated_rows):
    texts = [
        *generated_rows,
        ["<&>\r\n\x01_x0041\x02", *[None] * 800, "far right"],
        *[["many"]] * workbooks.LINES_PER_BATCH,
    ]
    numbered_rows = [(3 * n + 1, cells) for n, cells in enumerate(texts)]
    lines_df = spark.createDataFrame(numbered_rows, "line_no long, texts array<string>")
    sheet_columns = dict.fromkeys(
        ("source", "file_name", "sheet_name", "sheet_order"), lit("a")
    ) | {"numbers": lit([1.5])}
    folder = Location(spark, str(tmp_path_factory.mktemp("round-trip")))
    workbooks.write_workbooks(
        lines_df.withColumns(sheet_columns), folder, xlsx.MAX_LINES
    ).collect()
    actual_df, _ = workbooks.read_first_sheets(
        read_files(spark, folder.path), "file_name"
    )
    assert collect_sorted_rows(actual_df, "line_no", "cells") == [
        (line_no, [*cells, "1.5"]) for line_no, cells in numbered_rows
    ]


def test_reads_shared_strings_and_date_formatted_cells():
    cells = '<c r="A3" s="1"><v>46023</v></c><c s="2"><v>46054</v></c>'
    cells += '<c r="D3" t="s"><v>1</v></c><c s="3"><v>2.5</v></c>'
    formats = '<numFmt numFmtId="164" formatCode="mmm\\-yy"/>'
    formats += '<numFmt numFmtId="165" formatCode="[Red]0.0&quot;day&quot;"/>'
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 164, 165))
    parts = {
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN_XMLNS}><sheetData><row r="3">{cells}</row></sheetData></worksheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}><si><t>a</t></si><si><r><t>US </t></r><r><t>Dollar</t></r></si></sst>",
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
    }
    texts = ["2026-01-01", "2026-02-01", None, "US Dollar", "2.5"]
    cell_types = ["date", "date", None, "text", "number"]
    assert list(xlsx.read_sheet(workbook(**parts))) == [(3, texts, cell_types)]


def test_interrupted_write_preserves_existing_file(tmp_path):
    (tmp_path / "a.xlsx").write_bytes(b"earlier")
    with pytest.raises(KeyboardInterrupt), replacing(
        tmp_path.as_uri(), "a.xlsx"
    ) as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "a.xlsx": b"earlier"
    }


@pytest.fixture
def landed(tmp_path) -> str:
    grid = [*HEADER, ["1.10.2026", "1,5", "2", "3", "-"]]
    return write_landing_tables(
        tmp_path / "landed",
        source_spec=[
            spec("a/b"),
            spec("grid", "monthly_grid"),
            spec("wide", "wide_csv"),
            spec(LONG_NAME, "long_csv"),
        ],
        raw_payload=[
            payload(
                1, "a/b", "2026-04-02", '{"Cur_OfficialRate": 1.23455}', currency="USD"
            ),
            payload(2, "a/b", "2026-03-09", '{"Cur_OfficialRate": 2}', currency="EUR"),
        ],
        sheet_grid=[
            {
                "source": "grid",
                "fetched_at": parse_timestamp("2026-12-01"),
                "row_no": n,
                "cells": row,
            }
            for n, row in enumerate(grid)
        ],
    )


def test_exports_one_workbook_per_source_with_sheets_in_date_order(
    spark, landed, tmp_path
):
    folder = tmp_path / "hand over" / "workbooks"
    file_names = dict(
        collect_sorted_rows(
            exports.workbook_export(spark, landed, str(folder.parent)),
            "source",
            "file_name",
        )
    )
    (folder / file_names["grid"]).write_text("an earlier export")
    exports.workbook_export(spark, landed, str(folder.parent))

    monthly, yearly = (file.read_bytes() for file in sorted(folder.iterdir()))
    with ZipFile(folder / file_names["a/b"]) as package:
        parts = {
            path: ElementTree.fromstring(package.read(path))
            for path in package.namelist()
        }
    assert [sheet.get("name") for sheet in parts["xl/workbook.xml"][0]] == [
        "March, 2026",
        "April, 2026",
    ]
    assert read_sheet_lines(monthly, 1) == [
        (1, ["date", "usd_rate", "eur_rate"]),
        (2, ["02.04.2026", "1.2346"]),
        (3, [SUMMARY_LABEL, "1.2346", "nan"]),
    ]
    assert read_sheet_lines(yearly) == [
        (1, list(exports.YEAR_SHEET_HEADER)),
        (2, ["01.10.2026", "1.5", "2.0", "3.0"]),
    ]


def test_csv_export_overwrites_previous_export_and_preserves_order(
    spark, landed, sample_dir, tmp_path
):
    exports.report_sheet_export(spark, sample_dir, str(tmp_path))
    for file in (tmp_path / "sheets").rglob("*.csv"):
        lines = csv.DictReader(file.read_text(encoding="utf-8").splitlines())
        sort_keys = [(line["source"], int(line["line_no"])) for line in lines]
        assert sort_keys == sorted(sort_keys)

    assert exports.report_sheet_export(spark, landed, str(tmp_path)).count() == 4
    assert collect_sorted_rows(
        read_sheet(Location(spark, str(tmp_path / "sheets")), "a/b", day("2026-03-01"))
    ) == [
        ("a/b", 1, 1, "March, 2026", "09.03.2026", None, "2.0000"),
        ("a/b", 1, 2, "March, 2026", SUMMARY_LABEL, "nan", "2.0000"),
    ]


def test_oversized_sheet_keeps_previous_workbook_without_blocking_others(
    spark, landed, tmp_path
):
    store = Store.open(spark, tmp_path)
    reports.monthly_run(spark, landed, store.root.path, as_of=day("2026-04-01"))
    input_dfs = store[REPORT].read(), store[spreadsheets.YEAR_TABLES].read()
    file_names = dict(
        collect_sorted_rows(
            exports.publish_workbooks(*input_dfs, store, max_lines=3),
            "source",
            "file_name",
        )
    )
    (tmp_path / "workbooks" / file_names["a/b"]).write_text("an earlier export")

    assert collect_sorted_rows(
        exports.publish_workbooks(*input_dfs, store, max_lines=2), "source"
    ) == [("grid",)]
    assert {file.name for file in (tmp_path / "workbooks").iterdir()} == set(
        file_names.values()
    )
    assert (
        tmp_path / "workbooks" / file_names["a/b"]
    ).read_text() == "an earlier export"
    assert collect_sorted_rows(
        store.load("workbook_sheets").dropna(subset="error"), "source"
    ) == [("a/b",)]


def test_workbook_names_are_consistently_formatted_and_unique_per_source(spark):
    sources = ["", "a", "A", "a/b", "a b", "x" * 200, "x" * 201, LONG_NAME]
    names = collect_sorted_rows(
        spark.createDataFrame(zip(sources), "source string").select(
            exports.workbook_name()
        )
    )
    assert len({name.lower() for (name,) in names}) == len(sources)
    assert all(
        name.isascii() and name.count("_") == 2 and len(name) < 80 for (name,) in names
    )


def test_large_csv_sheet_is_written_to_single_file(spark_at_scale, tmp_path):
    constants = {name: lit(1).cast(dtype) for name, dtype in SHEET_COLUMNS.items()}
    lines_df = spark_at_scale.range(xlsx.MAX_LINES + 200_000).withColumns(
        constants | {"line_no": col("id").cast("int")}
    )
    write_sheets(
        lines_df.withColumn("month_start", lit(day("2026-03-01"))),
        Location(spark_at_scale, str(tmp_path)),
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 1


def test_monthly_job_exports_one_month_from_backfilled_store(spark, landed, tmp_path):
    backfill.backfill_all_sources(spark, landed, str(tmp_path))
    for _ in range(2):
        lines_df = exports.monthly_workbook_run(
            spark, landed, str(tmp_path), as_of=day("2026-04-30")
        )
        assert collect_sorted_rows(
            lines_df, "source", "line_no", "date_text", "eur_text", "usd_end"
        ) == [
            ("a/b", 1, "09.03.2026", "2.0000", None),
            ("a/b", 2, SUMMARY_LABEL, "2.0000", None),
            ("grid", 1, "01.10.2026", None, 1.5),
        ]
    assert (
        exports.monthly_workbook_run(
            spark, landed, str(tmp_path), as_of=day("2026-09-01")
        ).count()
        == 1
    )
    assert len(list((tmp_path / "workbooks").iterdir())) == 2


def write_downloads(
    spark,
    folder: Path,
    manifest_schema: str,
    files: dict[str, tuple[bytes | None, dict | None]],
) -> str:
    (folder / FILES_DIR).mkdir(parents=True)
    for name, (content, _) in files.items():
        if content is not None:
            (folder / FILES_DIR / name).write_bytes(content)
    manifest_rows = [
        {**metadata, "file_name": name}
        for name, (_, metadata) in files.items()
        if metadata
    ]
    spark.createDataFrame(
        manifest_rows, f"file_name string, {manifest_schema}"
    ).write.parquet(str(folder / MANIFEST_NAME))
    return str(folder)


def test_csv_downloads_are_decoded_with_declared_charset(spark, landed, tmp_path):
    long_csv = '01.11.2026," Лоант,\n""в""",EUR,1,"2,5"\r\n\r\nsoon,Варент,USD,1,3\r\n'
    files = {
        "1.csv": (
            'Дата,EUR,USD\n01.11.2026,"4,5",3\n02.11.2026,5\n'.encode(),
            {"payload_id": 1, "source": "wide"},
        ),
        "2 +%41.csv": (
            long_csv.encode("cp1251"),
            {"payload_id": 2, "source": LONG_NAME, "charset": "CP1251"},
        ),
        "3.csv": (b"", {"payload_id": 3, "source": "wide"}),
        "notes.txt": (b"1,2,3", None),
    }
    store = Store.open(spark, tmp_path / "output")
    folder = write_downloads(spark, tmp_path, ingest.CSV_MANIFEST_SCHEMA, files)
    assert collect_sorted_rows(
        ingest.ingest_csv_folder(spark, landed, folder, store.root.path)
    ) == [
        (1, 1, "wide", day("2026-11-01"), None, 3.0, 4.5),
        (1, 2, "wide", day("2026-11-02"), None, None, 5.0),
        (2, 0, LONG_NAME, day("2026-11-01"), 'Лоант,\n"в"', None, 2.5),
        (2, 1, LONG_NAME, None, "Варент", 3.0, None),
    ]
    assert collect_sorted_rows(
        store.load("csv_quarantine"), "file_name", "record_no", "reason"
    ) == [
        ("1.csv", 2, "too_few_fields"),
        ("2 +%41.csv", 1, "bad_date"),
        ("notes.txt", None, "no_csv_source"),
    ]


def test_csv_folder_report_matches_report_from_equivalent_payloads(spark, tmp_path):
    payloads = [
        payload(1, LONG_NAME, "2026-11-01", "Date,EUR,USD\n02.11.2026,9,9"),
        payload(
            2, LONG_NAME, "2026-11-01", "Date,EUR,USD\n02.11.2026,4,3\n05.11.2026,6,5"
        ),
        payload(3, "emptied", "2026-11-01", "Date,EUR,USD\n02.11.2026,4,3"),
        payload(4, "emptied", "2026-11-01", ""),
        payload(5, "down", "2026-11-01", None, status=503),
    ]
    specs = [spec(source, "wide_csv") for source in (LONG_NAME, "emptied", "down")]
    landing_dir = write_landing_tables(
        tmp_path, source_spec=specs, raw_payload=payloads
    )
    store = Store.open(spark, tmp_path / "output")
    files = {f"{row['payload_id']}.csv": (row["body"], row) for row in payloads}
    folder = write_downloads(spark, tmp_path, ingest.CSV_MANIFEST_SCHEMA, files)
    report_df = ingest.report_csv_folder(spark, landing_dir, folder, store.root.path)
    assert_same_rows(
        report_df.drop("shape"), reports.wide_csv_report(spark, landing_dir)
    )
    assert collect_sorted_rows(store[OUTCOMES].read(), "outcome") == [
        ("failed",),
        ("ok",),
        ("unreadable",),
    ]


def test_workbook_ingest_loads_grid_and_quarantines_bad_files(spark, landed, tmp_path):
    valid_xlsx = workbook(
        (1, ["Title"]), (2, [None, "EURO"]), (5, ["2026-01-01", None, 2.5])
    )
    malformed_xlsx = workbook(
        *((n, ["read before the tear"]) for n in range(1, 3000)), (3000, ["<"])
    )
    metadata = {
        "source": LONG_NAME,
        "fetched_at": parse_timestamp("2026-03-08T02:30:00.5"),
    }
    files = {
        "a.xlsx": (valid_xlsx, metadata),
        "cut.xlsx": (valid_xlsx[:-40], metadata | {"source": "cut"}),
    }
    files |= {
        "torn.xlsx": (malformed_xlsx, metadata | {"source": "torn"}),
        "unlisted.xlsx": (valid_xlsx, None),
    }
    store = Store.open(spark, tmp_path / "output")
    folder = write_downloads(spark, tmp_path, ingest.WORKBOOK_MANIFEST_SCHEMA, files)
    cells_df = ingest.ingest_workbook_folder(spark, folder, store.root.path)
    download_key = metadata.values()
    assert collect_sorted_rows(cells_df) == [
        (*download_key, 0, 1, "EURO"),
        (*download_key, 3, 0, "2026-01-01"),
        (*download_key, 3, 2, "2.5"),
    ]
    assert collect_sorted_rows(store.load("workbook_quarantine"), "file_name") == [
        (name,) for name in list(files)[1:]
    ]
    assert (
        store[ingest.LANDED_GRID].read().dtypes
        == LandingZone(spark, landed).grids.dtypes
    )


def test_year_table_uses_latest_valid_file_regardless_of_declared_formats(
    spark, tmp_path
):
    def build_xlsx(*rows: list, header: list = HEADER) -> bytes:
        return workbook(*enumerate([["Title"], *header, *rows], 1))

    months = [[dt.date(2025, month, 1), month, 2.5, 3, 4] for month in range(1, 13)]
    mixed_type_rows = [
        ["1.02.2026", "1,5", 2, "-", dt.date(2026, 1, 1)],
        [2026, 1, 2, 3, 4],
        ["1.03.2026", 1, "#N/A", 3, 4],
    ]
    attempts = [
        ("a", build_xlsx(*months)),
        ("a", build_xlsx(*months, *mixed_type_rows)),
        ("a", build_xlsx(*months, header=HEADER[::-1])),
    ]
    attempts += [
        ("a", b"<h1>Closed</h1>"),
        ("stranger", build_xlsx(*months)),
        ("b", build_xlsx(*months)),
    ]
    files = [
        payload(
            n,
            source,
            "2026-01-01",
            body,
            file_id=n,
            status=500 if source == "b" else 200,
        )
        for n, (source, body) in enumerate(attempts)
    ]
    folder = write_landing_tables(
        tmp_path,
        source_spec=[spec(source, "monthly_grid") for source in "ab"],
        sheet_file=files * 2,
    )
    store = Store.open(spark, tmp_path / "output")
    expected = [
        ("a", month + 2, 1, f"01.{month:02}.2025", month, 2.5, 3, 4)
        for month in range(2, 13)
    ]
    year_table_df = spreadsheets.xlsx_download_year_table(
        spark, folder, store.root.path
    )
    assert collect_sorted_rows(year_table_df) == [
        *expected,
        ("a", 15, 1, "01.02.2026", 1.5, 2, None, None),
    ]
    reasons = [
        (2, "lacking_columns"),
        (3, "unreadable"),
        (4, "unknown_source"),
        (5, "failed"),
    ]
    assert (
        collect_sorted_rows(store.load("sheet_file_quarantine"), "file_id", "reason")
        == reasons
    )
    assert (
        collect_sorted_rows(store.load("bad_latest_downloads"), "file_id", "reason")
        == reasons[1:]
    )


@parametrize_jobs("xlsx_download_year_table")
def test_xlsx_year_tables_match_python_reference(result, tables):
    specs = {
        row["source"]: row
        for row in read_landing_rows(tables, "source_spec")
        if row["shape"] == "monthly_grid"
    }
    expected = {}
    for file in sorted(
        read_landing_rows(tables, "sheet_file"),
        key=lambda file: (file["fetched_at"], file["file_id"]),
    ):
        source = file["source"]
        if (
            source in specs
            and file["status"] == 200
            and (rows := parse_year_rows(file["body"], specs[source])) is not None
        ):
            expected[source] = [
                (source, row_no, file["file_id"], *values)
                for row_no, *values in rows[-12:]
            ]
    assert_same_rows(result, [row for rows in expected.values() for row in rows])
