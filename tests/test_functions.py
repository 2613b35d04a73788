"""Tests for column functions, using hand-written and generated inputs. All malformed input is synthetic."""

import csv as python_csv
import datetime as dt
import io
import itertools
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ratemill.functions import csv
from ratemill.functions.dates import (
    DATE_FORMATS,
    month_label,
    previous_month,
    reporting_window,
    format_request_date,
    to_date,
)
from ratemill.functions.json import top_level_field
from ratemill.functions.numbers import (
    array_median,
    format_four_decimals,
    median_of_three,
    to_number,
)
from ratemill.functions.text import decode_body, is_blank, trim_whitespace
from tests import plain_model
from tests.awkward_tables import (
    EDGE_CASE_DATES,
    EDGE_CASE_JSON,
    EDGE_CASE_RATES,
    EDGE_CASE_JSON_VALUES,
)
from tests.support import day, parse_timestamp


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Return a function that evaluates an expression over a `value` column. Runs with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def apply(expression, values) -> list:
        return (
            session.createDataFrame(pa.table({"value": list(values)}))
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return apply


@pytest.mark.parametrize(
    ("style", "readings"),
    [
        (
            "comma",
            {
                "10,1": 10.1,
                " 1.5\xa0": 1.5,
                "+.5": 0.5,
                "1e3": 1000.0,
                "12 700,5": None,
                "1,234.56": None,
            },
        ),
        ("thousands", {"3,577.12": 3577.12, "1,2,3": 123.0, "x": None}),
        (
            "plain",
            {
                "5.": 5.0,
                "-0": 0.0,
                "1,5": None,
                "1.5d": None,
                "0x10": None,
                "nan": None,
                "1e999": None,
            },
        ),
        (None, {"1.5": None}),
    ],
)
def test_to_number_uses_source_number_style(evaluate, style, readings):
    assert evaluate(to_number("value", lit(style).cast("string")), readings) == list(
        readings.values()
    )


@pytest.mark.parametrize("style", ["comma", "thousands", "plain"])
def test_to_number_matches_reference_on_short_strings_and_edge_cases(evaluate, style):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("10.,e+- d", repeat=length)
    ]
    texts += [*EDGE_CASE_RATES, "9" * 400 + ".0", "0." + "3" * 400]
    assert evaluate(to_number("value", lit(style)), texts) == [
        plain_model.number(text, style) for text in texts
    ]


@pytest.mark.parametrize("date_format", [*DATE_FORMATS, "yyyyMMdd"])
def test_to_date_parses_only_declared_format(evaluate, date_format):
    texts = [
        *EDGE_CASE_DATES,
        "01.11.2026",
        "1/11/2026",
        "29.02.2024",
        "29.02.2100",
        "001.11.2026",
        "20261101",
        None,
    ]
    expected = [plain_model.date(text, date_format) for text in texts]
    assert evaluate(to_date("value", lit(date_format)), texts) == expected


def test_reporting_window_is_previous_month(evaluate):
    timestamps = map(
        parse_timestamp, ["2026-01-01T00:00:00", "2026-03-31T23:59:59.999999"]
    )
    assert evaluate(previous_month("value"), timestamps) == [
        day("2025-12-01"),
        day("2026-02-01"),
    ]
    assert reporting_window(dt.date(2024, 3, 31)) == (
        day("2024-02-01"),
        day("2024-02-29"),
    )
    assert reporting_window(dt.date(2026, 1, 1)) == (
        day("2025-12-01"),
        day("2025-12-31"),
    )


def test_formats_dates_for_urls_and_sheets(evaluate):
    cases = {
        "d/M/yyyy": "3/2/2026",
        "d,M,yyyy": "3,2,2026",
        "MM/dd/yyyy": "02/03/2026",
        "yy": None,
    }
    assert evaluate(
        format_request_date(lit(day("2026-02-03")), "value"), cases
    ) == list(cases.values())
    assert evaluate(month_label("value"), [day("2026-11-30")]) == ["November, 2026"]


def test_formats_rates_with_four_decimals(evaluate):
    cases = {
        0.00015: "0.0002",
        -2.00005: "-2.0001",
        1.000049999999: "1.0001",
        1e-9: "0.0000",
        -1e-9: "0.0000",
    }
    cases |= {12345678.9: "12345678.9000", 1e35: f"{10**35}.0000", None: None}
    assert evaluate(format_four_decimals("value"), cases) == list(cases.values())


def test_medians(evaluate):
    assert evaluate(array_median("value"), [[3.0, 1.0, 2.0], [4.0, 1.0], [], None]) == [
        2.0,
        2.5,
        None,
        None,
    ]
    permutations = list(itertools.permutations([1.0, 2.0, 3.0]))
    assert (
        evaluate(median_of_three(*(col("value")[n] for n in range(3))), permutations)
        == [2.0] * 6
    )


def test_recognizes_unicode_whitespace(evaluate):
    chars = [chr(code_point) for code_point in range(0x3001)]
    assert evaluate(is_blank("value"), chars) == [
        char in plain_model.WHITESPACE for char in chars
    ]
    padded = [f"{char}a {char}" for char in chars]
    assert evaluate(trim_whitespace("value"), padded) == [
        text.strip(plain_model.WHITESPACE) for text in padded
    ]


@pytest.mark.parametrize(
    ("charset", "codec"),
    [("Windows-1251", "cp1251"), ("cp1251", "cp1251"), (None, "utf-8")],
)
def test_decodes_arbitrary_bytes(evaluate, charset, codec):
    rng = Random(1)
    bodies = [
        bytes(range(256)),
        b"\xef\xbb\xbf" * 2 + b"a",
        *(rng.randbytes(6) for _ in range(3000)),
    ]
    expected = [
        body.decode(codec, errors="replace").removeprefix("\ufeff") for body in bodies
    ]
    assert evaluate(
        decode_body("value", lit(charset).cast("string")), [None, *bodies]
    ) == ["", *expected]


def test_csv_records_round_trip(evaluate):
    rng = Random(1)

    def generate_field() -> str:
        return "".join(
            rng.choices(["a", " ", ",", '"', "\n", "\r\n", "я"], k=rng.randrange(4))
        )

    def to_csv(records: list[list[str]]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([python_csv.QUOTE_MINIMAL, python_csv.QUOTE_ALL])
        line_terminator = rng.choice(["\n", "\r\n", "\n\n"])
        python_csv.writer(
            buffer, lineterminator=line_terminator, quoting=quoting
        ).writerows(records)
        return buffer.getvalue()

    files = [
        [
            [generate_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(4))
        ]
        for _ in range(500)
    ]
    files.append([["x" * 200_000, '"' * 100_000]] * 2)
    assert evaluate(csv.records("value"), map(to_csv, files)) == files


def test_json_parsing_is_strict(evaluate):
    texts = [
        *EDGE_CASE_JSON,
        *(f'{{"Cur_OfficialRate": {value}}}' for value in EDGE_CASE_JSON_VALUES),
    ]
    # Synthetic injection attempts that try to escape a JSON wrapper around the input.
    texts += [
        '{"a":1}],"items":[{"Cur_OfficialRate":5}',
        '{"a":1}],"items":[{},{"Cur_OfficialRate":5}',
    ]
    for text, actual in zip(
        texts, evaluate(top_level_field("value", "Cur_OfficialRate"), texts)
    ):
        parsed = plain_model.Page(body=text.encode(), charset=None).json()
        value = parsed.get("Cur_OfficialRate") if isinstance(parsed, dict) else None
        assert actual == {
            "is_object": isinstance(parsed, dict),
            "is_present": value is not None,
            "number": (
                value
                if isinstance(value, float) and abs(value) < float("inf")
                else None
            ),
            "string": value if isinstance(value, str) else None,
        }, text
