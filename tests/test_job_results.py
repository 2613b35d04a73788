"""Check every job that has an exact result against an independent SQL or pure-Python reference implementation."""

from ratemill import crosscheck
from ratemill.jobs import get_all_jobs
from ratemill.vocabulary import PAYLOAD_SHAPES
from tests.plain_model import (
    SUMMARY_LABEL,
    ReferenceModel,
    group_by,
    get_reference_model,
)
from tests.support import (
    assert_same_rows,
    parametrize_jobs,
    day,
    collect_sorted_rows,
    run_sql,
)


@parametrize_jobs(*(f"{shape}_report" for shape in PAYLOAD_SHAPES))
def test_payload_shape_report_matches_python_reference(job_name, result, tables):
    assert_same_rows(
        result,
        get_reference_model(tables).report_lines(job_name.removesuffix("_report")),
    )


@parametrize_jobs(*(name for name in get_all_jobs() if hasattr(ReferenceModel, name)))
def test_job_matches_python_reference(job_name, result, tables):
    assert_same_rows(result, getattr(get_reference_model(tables), job_name)())


@parametrize_jobs(
    *(name for name in get_all_jobs() if name in crosscheck.list_query_names())
)
def test_job_matches_sql_reference(job_name, result, tables):
    expected = run_sql(tables, crosscheck.load_query(job_name))
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@parametrize_jobs("workbook_export")
def test_workbooks_have_monthly_sheets_or_single_year_sheet(result, tables):
    expected = []
    for (source, sheet_no), lines in group_by(
        get_reference_model(tables).report_sheet_export(), lambda line: line[:2]
    ).items():
        expected.append(
            (source, sheet_no, lines[0][3], len(lines), lines[0][4], SUMMARY_LABEL)
        )
    year_rows = collect_sorted_rows(
        run_sql(tables, crosscheck.load_query("grid_last_twelve"))
    )
    for source, rows in group_by(year_rows, lambda row: row[0]).items():
        expected.append((source, 1, "Курс за год", len(rows), rows[0][2], rows[-1][2]))
    assert_same_rows(result.drop_columns("file_name"), expected)


@parametrize_jobs("monthly_average_panel")
def test_panel_precedence_is_payload_then_archive_then_published(result, tables):
    monthly_averages = {}
    for source, _, period, _, usd, _, eur in collect_sorted_rows(
        run_sql(tables, crosscheck.load_query("grid_last_twelve"))
    ):
        monthly_averages[source, day(f"{period[6:]}-{period[3:5]}-01")] = (
            "published",
            usd,
            eur,
        )
    archive_lines = collect_sorted_rows(
        run_sql(tables, crosscheck.load_query("archive_monthly_report"))
    )
    for origin, lines in {
        "archive": archive_lines,
        "payload": get_reference_model(tables).report_lines(),
    }.items():
        monthly_averages |= {
            line[:2]: (origin, *line[4:]) for line in lines if line[3] == SUMMARY_LABEL
        }
    expected = [
        (
            *key,
            origin,
            usd,
            eur,
            eur / usd if (usd or 0) > 0 and (eur or 0) > 0 else None,
        )
        for key, (origin, usd, eur) in monthly_averages.items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs("monthly_workbook_run")
def test_exported_workbooks_contain_formatted_month_or_year_table(result, tables):
    expected = [
        (source, line_no, sheet_name, *texts, None, None, None, None)
        for source, _, line_no, sheet_name, *texts in get_reference_model(
            tables
        ).report_sheet_export()
        if sheet_name == "December, 2025"
    ]
    year_rows = collect_sorted_rows(
        run_sql(tables, crosscheck.load_query("grid_last_twelve"))
    )
    for source, rows in group_by(year_rows, lambda row: row[0]).items():
        expected += [
            (source, n, "Курс за год", row[2], None, None, *row[3:])
            for n, row in enumerate(rows, 1)
        ]
    assert_same_rows(result, expected)
