"""Small landing tables with far more edge cases than real data. All pages, rates and corruption are synthetic."""

import datetime as dt
import itertools
import math
from random import Random

from ratemill.vocabulary import PAYLOAD_SHAPES, PER_CURRENCY_SHAPES, PER_DAY_SHAPES
from tests.support import day, spec, parse_timestamp

DATE_PATTERNS = {
    "dd.MM.yyyy": "%d.%m.%Y",
    "yyyy-MM-dd": "%Y-%m-%d",
    "dd/MM/yyyy": "%d/%m/%Y",
    "MM/dd/yyyy": "%m/%d/%Y",
}
EDGE_CASE_NAMES = [
    "_hidden",
    ".dot",
    "a/b c%2F+",
    'Ünï, "q"',
    "two\nlines ",
    "😀=*?",
    "\uffee",
    "Bank",
    "bank",
    "x:{y}[z]\\",
]
EDGE_CASE_RATES = [
    "-",
    "",
    " ",
    "nan",
    "inf",
    "0",
    "-0",
    "-3.5",
    "1e999",
    "1e2",
    "+.5",
    "5.",
    "1.5d",
    "1_0",
]
EDGE_CASE_RATES += ["1 2,5", "0x1p3", "0.00005", "2.00015", "١٢", "1,234.5"]
EDGE_CASE_RATES += ["\xa07,5 ", "\u200b7.5", "7.5\n", "\x1c7.5", "н/д"]
EDGE_CASE_DATES = [
    "",
    "31.02.2026",
    "1.1.26",
    "2026-1-5",
    "5.1.2026",
    "05.01.2026*",
    "00.01.2026",
    "01.01.0000",
    "today",
]
EDGE_CASE_DATES += [
    "31.12.9999",
    "0001-01-01",
    "\xa007.01.2026 ",
    "13/01/2026",
    "01/13/2026",
    "2026-01-05 00:00",
]
EDGE_CASE_JSON = [
    "",
    " \n",
    "[]",
    "7",
    "null",
    "{}",
    '{"Cur_OfficialRate":1}x',
    '{"Cur_OfficialRate":1}{"a":2}',
    "<p>busy",
]
EDGE_CASE_JSON += [
    '[{"Cur_OfficialRate":1}]',
    "{'Cur_OfficialRate':1}",
    '{"Cur_OfficialRate":1,}',
    '{"cur_officialrate":2}',
]
EDGE_CASE_JSON += [
    '{"a":{"Cur_OfficialRate":1}}',
    '{"a":NaN,"Cur_OfficialRate":1}',
    '{"a":1},{"b":2}',
    '{"a":1}]}',
    "\xa0{}",
]
EDGE_CASE_JSON += [
    '{"Cur_Official\\u0052ate":3.25}',
    '{/* */"Cur_OfficialRate":1}',
    '{"a":"\t","Cur_OfficialRate":1}',
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    '"2,5"',
    '" 2.5 "',
    '""',
    '"x"',
    "1e999",
    "NaN",
    "[1]",
    '{"a":1}',
    "01",
    "-0.0",
    "1.5E+3",
]
EDGE_CASE_JSON_VALUES += [
    "12",
    "123456789012345678901",
    "0.1234567890123456789012345",
    '"Infinity"',
    "+1",
    ".5",
]
HTML_NOISE = [
    "<!-- <tr><td>1</td></tr> -->",
    '<script>if (a<b) x = "<tr><td>";</script>',
    "<STYLE>td>b{}</STYLE >",
    "<br>",
]
HTML_NOISE += [
    "<img alt=\"<tr><td>\" title='a>b'/>",
    "1 < 2 &amp; 3 > 2",
    '<p title="<!--">x</p>',
    "<track>",
    "<?pi ?>",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    return _EdgeCaseTableBuilder(seed).tables()


class _EdgeCaseTableBuilder:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.ids = iter(self.random.sample(range(-50, 100_000), 20_000))

    def tables(self) -> dict[str, list[dict]]:
        shapes = [
            *PAYLOAD_SHAPES,
            *PAYLOAD_SHAPES,
            *["monthly_grid"] * 4,
            "range_table",
            "telex",
        ]
        names = [
            *EDGE_CASE_NAMES,
            *(f"source-{n}" for n in range(len(shapes) - len(EDGE_CASE_NAMES))),
        ]
        self.random.shuffle(names)
        specs = [self.spec(name, shape) for name, shape in zip(names, shapes)]
        specs[-2] |= {"date_format": "yyyyMMdd", "request_format": "yy"}
        sources = [
            *specs,
            self.spec("stranger", "range_table"),
            self.spec("outsider", "monthly_grid"),
        ]
        tables = {
            "run_request": [run for source in sources for run in self.runs(source)],
            "raw_payload": self.with_copies(
                row for source in sources for row in self.payloads(source)
            ),
            "sheet_grid": self.with_copies(
                row for source in sources[-8:] for row in self.grids(source)
            ),
            "quote_archive": self.with_copies(
                row for source in sources[::2] for row in self.quotes(source)
            ),
            "rate_lookup": [
                self.lookup(self.random.choice(sources[:9])) for _ in range(400)
            ],
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return {"source_spec": specs, **tables}

    def sometimes(self, default, *alternatives, share: float = 0.12):
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def with_copies(self, rows) -> list[dict]:
        return [copy for row in rows for copy in [row] * self.sometimes(1, 2, 5)]

    def spec(self, name: str, shape: str) -> dict:
        return spec(
            name,
            shape,
            date_format=self.random.choice(list(DATE_PATTERNS)),
            decimal_style=self.random.choice(["comma", "thousands", "plain", "roman"]),
            fill=self.random.choice(["none", "text", "number", "Text"]),
            pad_days=self.random.choice([0, 1, 4, 40, -2]),
            request_format=self.random.choice([*DATE_PATTERNS, "d/M/yyyy", "d,M,yyyy"]),
            url_template=self.sometimes(
                "https://x.example/$1\\{currency}?a={from}&b={to}&c={from}",
                None,
                "",
                "{TO}",
            ),
        )

    def runs(self, source: dict):
        for as_of in self.random.choices(
            ["2026-01-01", "2026-01-31T23:59:59.999999", "2024-03-31", "2026-02-07"],
            k=3,
        ):
            yield {
                "run_id": next(self.ids),
                "source": source["source"],
                "as_of": parse_timestamp(as_of),
            }

    def rate(self, source: dict, value: float | None = None) -> str:
        rate_text = f"{value or self.random.uniform(900, 1100):,.4f}"
        text_by_style = {
            "thousands": rate_text,
            "comma": rate_text.replace(",", "").replace(".", ","),
        }
        return text_by_style.get(source["decimal_style"], rate_text.replace(",", ""))

    def dirty_rate(self, source: dict) -> str:
        return self.sometimes(self.rate(source), *EDGE_CASE_RATES)

    def date(self, source: dict, value: dt.date) -> str:
        return self.sometimes(
            value.strftime(DATE_PATTERNS.get(source["date_format"], "%Y%m%d")),
            *EDGE_CASE_DATES,
        )

    def payloads(self, source: dict):
        shape = source["shape"]
        months = [day("2025-12-01"), day("2026-01-01"), day("2026-02-01")]
        days = [
            month + dt.timedelta(n)
            for month in months
            for n in ((0, 1, 27) if shape in PER_DAY_SHAPES else (0,))
        ]
        currencies = ["USD", "EUR"] if shape in PER_CURRENCY_SHAPES else [None]
        for payload_date, currency, page_no in itertools.product(
            days, currencies, [1, 2] if "paged" in shape else [1]
        ):
            body = None
            for _ in range(self.random.choice([1, 2, 3, 7])):
                body = self.sometimes(self.body(source, payload_date), body, share=0.3)
                charset = self.random.choice(
                    [None, "UTF-8", "CP1251", "windows-1251", "latin.1"]
                )
                yield {
                    "payload_id": next(self.ids),
                    "source": source["source"],
                    "currency": self.sometimes(
                        currency, None, "USD", "usd", "GBP", share=0.06
                    ),
                    "payload_date": self.sometimes(
                        payload_date, payload_date.replace(day=15), share=0.05
                    ),
                    "page_no": self.sometimes(page_no, 0, -1, 5, share=0.06),
                    "status": self.sometimes(200, None, 500, 404, 201, share=0.35),
                    "charset": charset,
                    "fetched_at": self.fetch_time(
                        self.sometimes("2026-01-05", "2026-02-02", "2026-03-08T02:00")
                    ),
                    "body": self.encoded(body, charset),
                }

    def fetch_time(self, start: str) -> dt.datetime:
        delay = dt.timedelta(
            minutes=5 * self.random.randrange(14),
            microseconds=self.sometimes(0, 1, 999_999),
        )
        return parse_timestamp(start) + delay

    def encoded(self, body: str | None, charset: str | None) -> bytes | None:
        if body is None:
            return self.random.choice([None, b""])
        content = body.encode(
            "cp1251" if "1251" in str(charset) else "utf-8", errors="replace"
        )
        corrupted = (
            content.replace(b"9", bad_bytes, 1)
            for bad_bytes in (b"\x98", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf")
        )
        return self.sometimes(content, b"\xef\xbb\xbf" + content, *corrupted)

    def body(self, source: dict, payload_date: dt.date) -> str:
        shape = source["shape"]
        offsets = sorted(self.random.sample(range(-3, 34), self.random.randrange(9)))
        days = [payload_date + dt.timedelta(offset) for offset in offsets]
        days += self.sometimes([], days[:2], share=0.3)
        if shape == "json_rate":
            value = self.sometimes(
                str(self.random.uniform(1, 9)), *EDGE_CASE_JSON_VALUES, share=0.4
            )
            return self.sometimes(
                f' {{"title": "Лоант", "Cur_OfficialRate" : {value}}}\n',
                *EDGE_CASE_JSON,
                share=0.3,
            )
        if shape == "wide_csv":
            records = [
                [self.date(source, d), self.dirty_rate(source), self.dirty_rate(source)]
                for d in days
            ]
            return self.csv([["Дата", "EUR", "USD"], *records])
        if shape == "long_csv":
            quote_keys = [
                (d, self.sometimes(code, " USD", "GBP", "USD"))
                for d in days
                for code in ("USD", "EUR")
            ]
            name = self.random.choice(["Варент", ' a, "b"\r\nc ', "", '"'])
            records = [
                [self.date(source, d), name, code, "1", self.dirty_rate(source), "9"]
                for d, code in quote_keys
            ]
            return self.csv(records)
        page = f"<!DOCTYPE html><html><body>{self.noise()}{self.markup(source, payload_date, days)}</body></html>"
        return self.sometimes(
            page, page[: page.find("<td", len(page) // 2)], "<h1>Closed</h1>"
        )

    def csv(self, records: list[list[str]]) -> str:
        def format_field(text: str) -> str:
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if set(text) & set(',"\r\n') else self.sometimes(text, quoted)

        lines = (
            ",".join(
                map(format_field, self.sometimes(record, record[:2], record[:1], []))
            )
            for record in records
        )
        return self.random.choice(["\n", "\r\n"]).join(lines) + self.random.choice(
            ["", "\n", "\n \n"]
        )

    def noise(self) -> str:
        return self.sometimes("", *HTML_NOISE, share=0.25)

    def element(
        self, tag: str, content: str, css_class: str | None = None, attributes: str = ""
    ) -> str:
        tag = self.sometimes(tag, tag.upper())
        if css_class:
            near_matches = [
                f'class="{css_class}s"',
                f'data-class="{css_class}"',
                f'class="{css_class.upper()}"',
            ]
            valid_variants = [
                f"CLASS = '{css_class}'",
                f'title="a>b" class="wide\n{css_class}"',
                f"class={css_class}",
            ]
            attributes += " " + self.sometimes(
                f'class="{css_class}"', *valid_variants, *near_matches
            )
        return f"<{tag}{attributes}>{content}</{tag.lower()}>"

    def cell(self, text: str, css_class: str | None = None, tag: str = "td") -> str:
        variants = [
            f"<b>{text[:2]}</b>{text[2:]}",
            f"&nbsp;{text}&#xA0;\n",
            text.replace(".", "&period;"),
        ]
        return self.element(
            tag,
            self.sometimes(text, *variants, f"{text}<!--1-->", share=0.3),
            css_class,
        )

    def row(self, *cells: str) -> str:
        return (
            self.element(
                "tr", "".join(self.sometimes(cells, cells[:2], (), share=0.08))
            )
            + self.noise()
        )

    def markup(self, source: dict, payload_date: dt.date, days: list[dt.date]) -> str:
        def render_rate(css_class: str | None = None, tag: str = "td") -> str:
            return self.cell(self.dirty_rate(source), css_class, tag)

        def render_date(
            value: dt.date, css_class: str | None = None, tag: str = "td"
        ) -> str:
            return self.cell(self.date(source, value), css_class, tag)

        def render_table(rows, css_class: str | None = None) -> str:
            return self.element(
                "table",
                f"<tr><th>Дата</th></tr><tbody>{''.join(rows)}</tbody>",
                css_class,
            )

        def render_labelled_rate(code: str) -> str:
            return self.cell(code) + self.element(
                "td", render_rate("currency_exchange", "span"), "text-right"
            )

        codes = self.sometimes(
            ["USD", "EUR", "QVB"], ["EUR", "USD"], ["USD"], ["USD", "EUR", "USD"]
        )
        unit_cell = "<td>1</td>"
        match source["shape"]:
            case "daily_table":
                return render_table(
                    self.row(
                        unit_cell, self.cell(code), unit_cell, "<td/>", render_rate()
                    )
                    for code in codes
                )
            case "labelled_page":
                inner_table = (
                    f"<td>{render_table([self.row(render_labelled_rate('USD'))])}</td>"
                )
                nested = self.sometimes(
                    "", inner_table, render_labelled_rate("ABC"), share=0.3
                )
                return self.sometimes(
                    "", self.picker(payload_date), share=0.6
                ) + render_table(
                    self.row(nested, render_labelled_rate(code)) for code in codes
                )
            case "class_cells":
                rate_table = render_table(
                    self.row(render_date(d, "stat-center"), render_rate("stat-right"))
                    for d in days
                )
                return f"<table><tr><td>{rate_table}</td></tr></table>"
            case "paged_class":
                rows = (
                    self.element(
                        "div",
                        render_date(d, "valuta", "div") + render_rate("kod", "p"),
                        "table_row",
                    )
                    for d in days
                )
                menu = self.cell(
                    self.random.choice(["1 Euro", "1 US Dollar", "1 euro"]),
                    "selected",
                    "li",
                )
                return (
                    menu
                    + "".join(rows)
                    + self.sometimes("", self.cell("»", "page-next", "a"), share=0.5)
                )
            case "paged_table":
                classes = ("tables", "table")
                rate_tables = (
                    render_table(
                        (
                            self.row(
                                unit_cell, render_date(d), render_rate(), render_rate()
                            )
                            for d in days
                        ),
                        name,
                    )
                    for name in classes
                )
                state = self.random.choice(["next", "next disabled", "previous"])
                return (
                    "".join(rate_tables)
                    + f'<li class="paginate_button {state}">Next</li>'
                )
        return render_table(
            self.row(render_date(d), unit_cell, render_rate(), unit_cell, render_rate())
            for d in days
        )

    def picker(self, payload_date: dt.date) -> str:
        options = (
            self.element("div", f"M{n}", "xdsoft_option", f' data-value="{n}"')
            for n in ("00", 0, 1, 11)
        )
        visible_dates = (
            payload_date.replace(day=1) + dt.timedelta(n)
            for n in range(-4, self.random.choice([1, 30]))
        )

        def render_cell(cell_date: dt.date) -> str:
            month_attribute = self.sometimes(
                f" data-month={cell_date.month - 1}", " data-month", ""
            )
            return self.element(
                "td", str(cell_date.day), "xdsoft_date", month_attribute
            )

        calendar = f"{''.join(options)}<table><tr>{''.join(map(render_cell, visible_dates))}</tr></table>"
        return self.element("div", calendar, "xdsoft_datetimepicker")

    def grids(self, source: dict):
        monthly_rates = [[self.rate(source) for _ in range(7)] for _ in range(18)]
        for month in range(1, 6):
            headers = [
                self.sometimes(None, "US Dollar"),
                self.sometimes("US Dollar", None),
                " ",
            ]
            headers += [" EURO\xa0", None, "EURO"]
            measures = [
                "Month",
                *["End of Month", "Monthly Average "] * 3,
                self.sometimes("High", None, ""),
            ]
            rows = [
                ["note"],
                self.sometimes(headers, None),
                ["per 1"],
                self.sometimes(measures, measures[:3]),
            ]
            for n, row in enumerate(monthly_rates):
                cells = (
                    self.sometimes(
                        cell, None, self.rate(source), *EDGE_CASE_RATES, share=0.06
                    )
                    for cell in row
                )
                full_row = [
                    self.date(
                        source,
                        dt.date(2024 + n // 12, self.sometimes(n % 12 + 1, 1), 1),
                    ),
                    *cells,
                ]
                rows.append(
                    self.sometimes(
                        full_row,
                        None,
                        [],
                        full_row[:3],
                        ["<a&b> _x0041_\r\n\x01z"],
                        share=0.08,
                    )
                )
            download = {
                "source": source["source"],
                "fetched_at": self.fetch_time(f"2026-0{month}-08T02:00"),
            }
            yield from (
                {**download, "row_no": n - 1, "cells": cells}
                for n, cells in enumerate(rows)
            )

    def quotes(self, source: dict):
        start_dates = [
            day("2024-02-01"),
            day("2024-06-20"),
            day("2025-02-01"),
            day("2025-03-20"),
            day("2025-06-20"),
        ]
        base_rate = self.random.uniform(1, 2000)
        for start in self.random.sample(start_dates, 4):
            shared_base_rate = self.sometimes(None, 1, 2, share=0.5)
            for n, currency in itertools.product(range(25), ["USD", "EUR"]):
                base_rate *= self.sometimes(
                    self.sometimes(self.random.uniform(0.995, 1.005), 1),
                    1.5,
                    0.01,
                    share=0.005,
                )
                rate_date = start + dt.timedelta(n)
                row = {
                    "source": source["source"],
                    "currency": currency,
                    "rate_date": rate_date,
                }
                if shared_base_rate and currency == "USD":
                    fetch_metadata = {
                        "quote_id": next(self.ids),
                        "fetched_at": parse_timestamp(str(rate_date)),
                    }
                    yield row | fetch_metadata | {
                        "rate_text": self.rate(source, shared_base_rate + n / 100)
                    }
                    continue
                for _ in range(self.random.choice([0, 1, 1, 1, 2, 5])):
                    rate_text = self.rate(
                        source, base_rate * self.sometimes(1, 100, 1.01, share=0.05)
                    )
                    delay = dt.timedelta(self.sometimes(0, -1, 9, 40, share=0.3))
                    yield row | {
                        "quote_id": next(self.ids),
                        "currency": self.sometimes(
                            currency, None, "usd", "", "QVB", share=0.05
                        ),
                        "rate_date": self.sometimes(rate_date, None, share=0.02),
                        "rate_text": self.sometimes(rate_text, None, *EDGE_CASE_RATES),
                        "fetched_at": self.fetch_time(str(rate_date + delay)),
                    }

    def lookup(self, source: dict) -> dict:
        value_date = day(self.random.choice(["2024-01-25", "2025-02-01", "2025-06-25"]))
        value_date += dt.timedelta(
            self.sometimes(self.random.randrange(45), 9, share=0.3)
        )
        return {
            "lookup_id": next(self.ids),
            "source": source["source"],
            "currency": self.sometimes("USD", "EUR", None, "usd", "ZZZ", share=0.4),
            "value_date": self.sometimes(
                value_date, None, day("9999-12-31"), day("1900-01-01")
            ),
            "amount": self.sometimes(
                self.random.uniform(-50, 500), None, math.nan, math.inf, 0.0
            ),
            "asked_at": self.fetch_time(
                str(
                    value_date
                    + dt.timedelta(self.random.choice([-40, -1, 0, 0, 9, 400]))
                )
            ),
        }
