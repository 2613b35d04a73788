"""Pure-Python reference model that computes the expected output of the payload jobs row by row, without Spark."""

import csv
import datetime as dt
import io
import json
import math
import re
from collections import Counter, defaultdict, namedtuple
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import zip_longest
from operator import itemgetter
from statistics import fmean
from types import SimpleNamespace

from tests.awkward_tables import DATE_PATTERNS
from tests.support import read_landing_rows

SUMMARY_LABEL = "Среднее за месяц"
CURRENCY_PAIR = ("USD", "EUR")
WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)

Entry = namedtuple("Entry", "page entry_no currency date text rate")


def number(text: str | None, style: str) -> float | None:
    normalized = (
        (text or "")
        .strip(WHITESPACE)
        .replace(",", {"comma": ".", "thousands": ""}.get(style, ","))
    )
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", normalized
    )
    return float(normalized) if is_number and math.isfinite(float(normalized)) else None


def date(text: str | None, date_format: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(
            (text or "").strip(WHITESPACE), DATE_PATTERNS[date_format]
        ).date()
    except (KeyError, ValueError):
        return None


def mean(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def at(items, index: int | None):
    return items[index] if index is not None and index < len(items) else None


def index_of(target, items: list) -> int | None:
    return items.index(target) if target in items else None


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class Node:
    def __init__(self, name: str, attributes: dict, parent: "Node | None"):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.content = []
        self.classes = attributes.get("class", "").split()

    def find(
        self, name: str | None = None, css_class: str | None = None
    ) -> list["Node"]:
        matches = []
        for child in self.children():
            is_match = name in (None, child.name) and css_class in (
                None,
                *child.classes,
            )
            matches += [child] * is_match + child.find(name, css_class)
        return matches

    def children(self) -> list["Node"]:
        return [item for item in self.content if isinstance(item, Node)]

    def ancestors(self) -> list["Node"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def raw_text(self) -> str:
        return "".join(
            item if isinstance(item, str) else item.raw_text() for item in self.content
        )

    def text(self) -> str:
        return self.raw_text().strip(WHITESPACE)

    def texts(self, name: str | None = None, css_class: str | None = None) -> list[str]:
        return [node.text() for node in self.find(name, css_class)]


class TreeBuilder(HTMLParser):
    def __init__(self, markup: str):
        super().__init__()
        self.root = self.open = Node("", {}, None)
        self.feed(markup)
        if self.rawdata.startswith("<!--"):
            # Some Python versions would parse an unterminated comment as markup.
            self.feed("-->")
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.open
        )
        self.open.content.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta", "track"):
            self.open = node

    def handle_endtag(self, tag):
        self.open = next(
            (
                node.parent
                for node in [self.open, *self.open.ancestors()]
                if node.name == tag
            ),
            self.open,
        )

    def handle_data(self, data):
        if self.open.name not in ("script", "style"):
            self.open.content.append(data)


class Page(SimpleNamespace):
    """A payload joined with its source spec."""

    @property
    def month(self) -> dt.date:
        return self.payload_date.replace(day=1)

    @cached_property
    def text(self) -> str:
        charset = (
            "cp1251"
            if (self.charset or "").lower() in ("cp1251", "windows-1251")
            else "utf-8"
        )
        return (
            (self.body or b"").decode(charset, errors="replace").removeprefix("\ufeff")
        )

    @cached_property
    def tree(self) -> Node:
        return TreeBuilder(self.text).root

    def rows(self) -> list[list[str]]:
        return [row.texts("td") for row in self.tree.find("tr")]

    def records(self) -> list[list[str]]:
        return [
            record
            for record in csv.reader(io.StringIO(self.text, newline=""))
            if record
        ]

    def json(self):
        try:
            return json.loads(self.text, parse_int=float, parse_constant=int)
        except ValueError:
            return None

    def offers(self) -> dict[str, str | None]:
        """Map each label to the first raw rate string listed for it."""
        rate_texts = {}
        if self.shape == "daily_table":
            for cells in self.rows():
                rate_texts.setdefault(at(cells, 1), at(cells, 4))
            return rate_texts
        for span in self.tree.find("span"):
            cell, classes = span.parent, (
                span.attributes.get("class"),
                span.parent.attributes.get("class"),
            )
            if cell.name == "td" and classes == ("currency_exchange", "text-right"):
                siblings = [
                    node for node in cell.parent.children() if node.name == "td"
                ]
                for label in siblings[: siblings.index(cell)]:
                    rate_texts.setdefault(label.text(), span.text())
        return rate_texts

    @cached_property
    def entries(self) -> list[Entry]:
        is_daily = self.shape in ("daily_table", "labelled_page", "json_rate")
        return [
            Entry(
                self,
                entry_no,
                currency,
                self.payload_date if is_daily else date(date_text, self.date_format),
                (text or "").strip(WHITESPACE) or None,
                number(text, self.decimal_style),
            )
            for entry_no, currency, date_text, text in self._printed_entries()
        ]

    def _printed_entries(self) -> list[tuple]:
        def unpivot(
            rows: list, date_idx: int, usd_idx: int, eur_idx: int
        ) -> list[tuple]:
            numbered = enumerate(filter(None, rows))
            columns = {"USD": usd_idx, "EUR": eur_idx}
            return [
                (n, code, at(row, date_idx), at(row, columns[code]))
                for n, row in numbered
                for code in CURRENCY_PAIR
            ]

        def add_currency(pairs) -> list[tuple]:
            return [
                (n, self.currency, *pair)
                for n, pair in enumerate(pairs)
                if self.currency in CURRENCY_PAIR
            ]

        def is_data_row(row: Node) -> bool:
            bodies = (node for node in row.ancestors() if node.name == "tbody")
            return any(
                node.name == "table" and "table" in node.classes
                for body in bodies
                for node in body.ancestors()
            )

        match self.shape:
            case "daily_table" if at(self.rows(), 1) and at(self.rows(), 2):
                return [
                    (0, code, None, at(row, 4))
                    for code, row in zip(CURRENCY_PAIR, self.rows()[1:])
                ]
            case "labelled_page" if set(CURRENCY_PAIR) <= set(self.offers()):
                return [(0, code, None, self.offers()[code]) for code in CURRENCY_PAIR]
            case "range_table":
                return unpivot(self.rows(), 0, 2, 4)
            case "paged_table":
                return unpivot(
                    [
                        row.texts("td")
                        for row in self.tree.find("tr")
                        if is_data_row(row)
                    ],
                    1,
                    2,
                    3,
                )
            case "class_cells":
                return add_currency(
                    zip_longest(
                        self.tree.texts("td", "stat-center"),
                        self.tree.texts("td", "stat-right"),
                    )
                )
            case "paged_class":
                rows = self.tree.find(None, "table_row")
                return add_currency(
                    [
                        at(row.texts(None, css_class), 0)
                        for css_class in ("valuta", "kod")
                    ]
                    for row in rows
                )
            case "json_rate":
                value = (
                    self.json().get("Cur_OfficialRate")
                    if isinstance(self.json(), dict)
                    else None
                )
                is_text_or_finite = (
                    isinstance(value, str)
                    or isinstance(value, float)
                    and math.isfinite(value)
                )
                return add_currency([(None, str(value) if is_text_or_finite else None)])
            case "wide_csv":
                return unpivot(self.records(), 0, 2, 1)[2:]
            case "long_csv":
                return [
                    (n, row[2], row[0], at(row, 4))
                    for n, row in enumerate(self.records())
                    if at(row, 2) in CURRENCY_PAIR
                ]
        return []


def forward_fill_entries(entries: list[Entry]) -> list[tuple]:
    """Forward-fill CSV entries into one row per day. Return no rows if a wide CSV has duplicate dates."""
    is_wide = bool(entries) and entries[0].page.shape == "wide_csv"
    valid_entries = [
        entry for entry in entries if entry.date and (is_wide or entry.rate is not None)
    ]
    by_date_currency = group_by(
        valid_entries, lambda entry: (entry.date, entry.currency)
    )
    if not valid_entries or is_wide and len(by_date_currency) < len(valid_entries):
        return []
    dates = {entry.date for entry in valid_entries}
    month = entries[0].page.month
    last_rates, daily_rows = {}, []
    for day in sorted(dates | {month + dt.timedelta(n) for n in range(31)}):
        for code in CURRENCY_PAIR:
            if any(entry.text for entry in by_date_currency[day, code]):
                last_rates[code] = mean(
                    entry.rate for entry in by_date_currency[day, code]
                )
        daily_rows += [(day, *map(last_rates.get, CURRENCY_PAIR))] * (
            min(dates) <= day <= max(dates)
        )
    return daily_rows


def format_four_decimals(rate: float) -> str:
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    rounded = context.quantize(
        context.quantize(Decimal(repr(rate)), Decimal("1e-8")), Decimal("1e-4")
    )
    return f"{rounded:zf}"


class ReferenceModel:
    """Expected job results. Each method named after a job returns that job's expected rows."""

    def __init__(self, landing_dir: str, date_formats: dict | None = None):
        self._folder = landing_dir
        specs = {
            spec["source"]: spec
            for spec in read_landing_rows(landing_dir, "source_spec")
        }
        for source, date_format in (date_formats or {}).items():
            specs[source]["date_format"] = date_format
        payloads = {
            row["payload_id"]: row
            for row in read_landing_rows(landing_dir, "raw_payload")
            if row["status"] == 200
        }
        sorted_rows = sorted(
            payloads.values(), key=lambda row: (row["fetched_at"], row["payload_id"])
        )
        self._answered = [
            Page(**{"shape": None, **specs.get(row["source"], {}), **row})
            for row in sorted_rows
        ]
        latest = {
            (page.source, page.currency, page.payload_date, page.page_no): page
            for page in self._answered
        }
        self._current = sorted(
            latest.values(), key=lambda page: (page.page_no, page.payload_id)
        )

    def pages(self, *shapes: str) -> list[Page]:
        return [page for page in self._current if not shapes or page.shape in shapes]

    def _entries(self, *shapes: str) -> list[Entry]:
        return [entry for page in self.pages(*shapes) for entry in page.entries]

    @cached_property
    def reports(self) -> dict[tuple, list[tuple]]:
        """The daily rows of each non-empty report, keyed by (source, month, shape)."""
        reports = {}
        for key, entries in group_by(
            self._entries(), lambda e: (e.page.source, e.page.month, e.page.shape)
        ).items():
            _, month, shape = key
            if shape.endswith("csv"):
                rows = forward_fill_entries(entries)[
                    slice(1, -1) if shape == "long_csv" else slice(None)
                ]
            else:
                by_date = sorted(
                    group_by(
                        (e for e in entries if e.date), lambda entry: entry.date
                    ).items()
                )
                rows = []
                for day, day_entries in by_date:
                    rate_columns = (
                        [entry.rate for entry in day_entries if entry.currency == code]
                        for code in CURRENCY_PAIR
                    )
                    rows += [(day, *rates) for rates in zip_longest(*rate_columns)]
            reports[key] = [row for row in rows if row[0].replace(day=1) == month]
        return {key: rows for key, rows in sorted(reports.items()) if rows}

    def report_lines(self, shape: str | None = None) -> list[tuple]:
        lines = []
        for (source, month, report_shape), rows in self.reports.items():
            formatted = [(f"{day:%d.%m.%Y}", usd, eur) for day, usd, eur in rows]
            formatted.append(
                (
                    SUMMARY_LABEL,
                    mean(row[1] for row in rows),
                    mean(row[2] for row in rows),
                )
            )
            lines += [
                (source, month, n, *line)
                for n, line in enumerate(formatted, 1)
                if shape in (None, report_shape)
            ]
        return lines

    @cached_property
    def _month_numbers(self) -> dict[tuple, int]:
        by_source = group_by(self.reports, lambda key: key[0])
        return {
            key[:2]: n for keys in by_source.values() for n, key in enumerate(keys, 1)
        }

    def monthly_run(self):
        shapes = {source: shape for source, _, shape in self.reports}
        december = dt.date(2025, 12, 1)
        for source, month, *line in self.report_lines():
            if month == december:
                yield source, shapes[source], month, "December, 2025", *line

    def backfill_all_sources(self):
        for (source, month, shape), rows in self.reports.items():
            rates = [
                [row[idx] for row in rows if row[idx] is not None] for idx in (1, 2)
            ]
            header = (
                source,
                month,
                shape,
                f"{month:%B, %Y}",
                self._month_numbers[source, month],
            )
            yield *header, len(rows), *map(len, rates), *map(mean, rates)

    def date_window_report(self):
        for (source, month, _), rows in self.reports.items():
            in_window = [
                row
                for row in rows
                if dt.date(2025, 11, 16) <= row[0] <= dt.date(2026, 2, 10)
            ]
            lines = [(f"{day:%d.%m.%Y}", usd, eur) for day, usd, eur in in_window]
            lines += [
                (
                    SUMMARY_LABEL,
                    mean(row[1] for row in in_window),
                    mean(row[2] for row in in_window),
                )
            ] * bool(in_window)
            yield from (
                (source, month, f"{month:%B, %Y}", n, *line)
                for n, line in enumerate(lines, 1)
            )

    def infer_date_format(self):
        for source, pages in group_by(
            self.pages("range_table"), lambda page: page.source
        ).items():
            samples = [
                (row[0], page.month) for page in pages for row in page.rows() if row
            ]
            match_counts = {
                candidate: sum(
                    (date(text, candidate) or dt.date.min).replace(day=1) == month
                    for text, month in samples
                )
                for candidate in (
                    "dd.MM.yyyy",
                    "yyyy-MM-dd",
                    "dd/MM/yyyy",
                    "MM/dd/yyyy",
                )
            }
            best_format = (
                max(match_counts, key=match_counts.get)
                if any(match_counts.values())
                else None
            )
            if samples:
                yield source, len(samples), best_format, max(
                    match_counts.values()
                ), best_format == pages[0].date_format

    def quarantine_replay(self):
        formats = {
            source: inferred
            for source, _, inferred, _, matches_spec in self.infer_date_format()
            if inferred and not matches_spec
        }
        models = (self, ReferenceModel(self._folder, formats))
        month_by_id = {page.payload_id: page.month for page in self.pages()}
        quarantine_counts = [
            Counter((row[3], month_by_id[row[0]]) for row in model.quarantine_entries())
            for model in models
        ]
        before, after = (
            {row[:2]: row[2:] for row in model.stream_monthly_report()}
            for model in models
        )
        for key in {(page.source, page.month) for page in self.pages()}:
            counts = (counter[key] for counter in quarantine_counts)
            yield *key, formats.get(key[0]), *counts, before.get(key, [0])[
                0
            ], *after.get(key, (0, None, None))

    def report_release_gate(self):
        request_key = itemgetter("source", "payload_date", "currency", "page_no")
        failed_requests = set(
            map(request_key, read_landing_rows(self._folder, "raw_payload"))
        )
        failed_requests -= {
            (page.source, page.payload_date, page.currency, page.page_no)
            for page in self.pages()
        }
        gaps = [
            *failed_requests,
            *(row for row in self.pagination_audit() if row[5] or row[6]),
        ]
        incomplete = {
            (source, payload_date.replace(day=1)) for source, payload_date, *_ in gaps
        }
        audit_rows = [*self.layout_drift_audit(), *self.currency_menu_audit()]
        wrong_currency_ids = {row[0] for row in audit_rows if "wrong_currency" in row}
        wrong_currency = {
            (page.source, page.month)
            for page in self.pages()
            if page.payload_id in wrong_currency_ids
        }
        for (source, month, _), rows in self.reports.items():
            rate_columns = [
                [row[idx] for row in rows if row[idx] is not None] for idx in (1, 2)
            ]
            implausible = any(
                not rates or min(rates) <= 0 or max(rates) > 5 * min(rates)
                for rates in rate_columns
            )
            violations = (
                (source, month) in incomplete,
                (source, month) in wrong_currency,
                implausible,
            )
            means = (None, None) if any(violations) else map(mean, rate_columns)
            yield source, month, len(rows), *violations, not any(violations), *means

    def backfill_restart(self):
        return [
            (*line, 1 if line[1] < dt.date(2026, 1, 1) else 2)
            for line in self.report_lines()
        ]

    def report_rerun_overwrite(self):
        late_keys = {
            (page.source, page.month)
            for page in self._answered
            if page.fetched_at >= dt.datetime(2026, 2, 2)
        }
        return [
            (*line, 2 if line[:2] in late_keys else 1) for line in self.report_lines()
        ]

    def report_sheet_export(self):
        for source, month, line_no, label, *rates in self.report_lines():
            null_value = "nan" if label == SUMMARY_LABEL else None
            texts = (
                null_value if rate is None else format_four_decimals(rate)
                for rate in rates
            )
            yield source, self._month_numbers[
                source, month
            ], line_no, f"{month:%B, %Y}", label, *texts

    def stream_monthly_report(self):
        return [(*row[:2], row[5], *row[-2:]) for row in self.backfill_all_sources()]

    def trim_vs_clip_means(self):
        by_source_month = group_by(
            self._entries("long_csv"),
            lambda entry: (entry.page.source, entry.page.month),
        )
        for (source, month), entries in by_source_month.items():
            filled = forward_fill_entries(entries)
            clipped, trimmed = (
                [row for row in rows if row[0].replace(day=1) == month]
                for rows in (filled, filled[1:-1])
            )
            if len(trimmed) < len(clipped):
                means = (
                    mean(row[idx] for row in rows)
                    for rows in (clipped, trimmed)
                    for idx in (1, 2)
                )
                yield source, month, len(clipped), len(trimmed), *means

    def decode_payloads(self):
        for page in self.pages():
            request_key = page.source, page.currency, page.payload_date, page.page_no
            yield page.payload_id, *request_key, page.text, len(
                page.text
            ), "\ufffd" in page.text

    def extract_quotes(self):
        for page, entry_no, currency, day, _, rate in self._entries():
            if day and rate is not None:
                in_month = day.replace(day=1) == page.month
                yield page.payload_id, entry_no, currency, page.source, page.page_no, day, rate, in_month

    def stream_payload_quotes(self):
        for page, entry_no, currency, day, _, rate in (
            entry for page in self._answered for entry in page.entries
        ):
            if day and rate is not None:
                yield page.payload_id, entry_no, currency, page.source, day, rate, page.fetched_at

    def quarantine_entries(self):
        for page in self.pages():
            if not page.entries:
                yield page.payload_id, -1, "BOTH", page.source, (
                    "no_entries" if page.shape else "unknown_source"
                ), None
        for page, entry_no, currency, day, text, rate in self._entries():
            if not day or rate is None:
                reason = (
                    "bad_date" if not day else "bad_number" if text else "missing_rate"
                )
                yield page.payload_id, entry_no, currency, page.source, reason, text

    def stream_currency_pairs(self):
        responses = (
            page
            for page in self._answered
            if page.shape == "json_rate" and page.currency in CURRENCY_PAIR
        )
        for key, pages in group_by(
            responses, lambda page: (page.source, page.payload_date)
        ).items():
            latest_pages = [
                {page.currency: page for page in pages}.get(code)
                for code in CURRENCY_PAIR
            ]
            rates = [page and page.entries[0].rate for page in latest_pages]
            state = (
                "waiting"
                if not all(latest_pages)
                else "unreadable" if None in rates else "paired"
            )
            yield *key, *(
                page and page.payload_id for page in latest_pages
            ), *rates, state

    def json_payload_audit(self):
        def classify_payload(page: Page) -> str:
            if not isinstance(page.json(), dict):
                return "not_an_object" if page.text.strip(WHITESPACE) else "empty"
            match page.json().get("Cur_OfficialRate"):
                case None:
                    return "no_rate"
                case float(value) if math.isfinite(value):
                    return "number"
                case str(text) if number(text, page.decimal_style) is not None:
                    return "numeric_text"
            return "bad_value"

        responses = (page for page in self._answered if page.shape == "json_rate")
        for key, pages in group_by(
            responses, lambda page: (page.source, page.month, classify_payload(page))
        ).items():
            yield *key, len(pages), min(page.payload_id for page in pages)

    def html_table_rows(self):
        pages = self.pages("daily_table", "range_table", "paged_table")
        return [
            (page.payload_id, n, page.source, row)
            for page in pages
            for n, row in enumerate(page.rows())
            if row
        ]

    def all_currency_quotes(self):
        for page in self.pages("daily_table", "labelled_page"):
            for code, text in page.offers().items():
                if re.fullmatch("[A-Z]{3}", code or ""):
                    yield page.payload_id, code, page.source, page.payload_date, text, number(
                        text, page.decimal_style
                    )

    def layout_drift_audit(self):
        for page in self.pages("daily_table"):
            rows = page.rows()
            codes = [at(row, 1) for row in rows]
            problems = {
                "no_rows": not (at(rows, 1) and at(rows, 2)),
                "wrong_currency": tuple(codes[1:3]) != CURRENCY_PAIR,
                "short_row": any(len(row) < 5 for row in rows[1:3]),
            }
            for problem in [name for name, detected in problems.items() if detected][
                :1
            ]:
                row_indices = (index_of(code, codes) for code in CURRENCY_PAIR)
                yield page.payload_id, page.source, page.payload_date, problem, *row_indices, len(
                    rows
                )

    def date_picker_audit(self):
        for page in self.pages("labelled_page"):
            if page.tree.find(None, "xdsoft_datetimepicker"):
                month, cells = str(page.payload_date.month - 1), page.tree.find(
                    None, "xdsoft_date"
                )
                options = page.tree.find("div", "xdsoft_option")
                option = at(
                    [
                        node.text()
                        for node in options
                        if node.attributes.get("data-value") == month
                    ],
                    0,
                )
                cell_no = index_of(
                    str(page.payload_date.day), [cell.text() for cell in cells]
                )
                cell_month = at(
                    [cell.attributes.get("data-month") for cell in cells], cell_no
                )
                is_wrong_month = None if cell_month is None else cell_month != month
                yield page.payload_id, page.source, page.payload_date, option, cell_no, cell_month, is_wrong_month

    def currency_menu_audit(self):
        for page in self.pages("paged_class"):
            label = at(page.tree.texts("li", "selected"), 0)
            selected = {"1 Euro": "EUR", "1 US Dollar": "USD"}.get(label)
            requested = page.currency
            n_rows = len(page.tree.find(None, "table_row"))
            status = (
                "unknown"
                if None in (selected, requested)
                else "ok" if selected == requested else "wrong_currency"
            )
            yield page.payload_id, page.source, requested, label, selected, status, n_rows

    def pagination_audit(self):
        def has_next_page(page: Page) -> bool:
            buttons = (
                set(button.classes)
                for button in page.tree.find("li", "paginate_button")
            )
            return bool(page.tree.find("a", "page-next")) or any(
                c & {"next", "disabled"} == {"next"} for c in buttons
            )

        paginated = self.pages("paged_class", "paged_table")
        listings = group_by(
            paginated,
            lambda page: (page.source, page.payload_date, page.currency or "BOTH"),
        )
        for key, pages in listings.items():
            missing = set(range(1, pages[-1].page_no + 1)) - {
                page.page_no for page in pages
            }
            pages_per_date = Counter(
                day
                for page in pages
                for day in {entry.date for entry in page.entries if entry.date}
            )
            n_overlaps = sum(n_pages > 1 for n_pages in pages_per_date.values())
            yield *key, len(pages), pages[-1].page_no, len(missing), has_next_page(
                pages[-1]
            ), n_overlaps

    def ordinal_zip_audit(self):
        listings = group_by(
            self._entries("class_cells", "paged_class"),
            lambda e: (e.page.source, e.page.payload_date),
        )
        for key, entries in listings.items():
            usd, eur = (
                [
                    (entry.date, entry.rate)
                    for entry in entries
                    if entry.currency == code
                ]
                for code in CURRENCY_PAIR
            )
            for n, (left, right) in enumerate(
                zip_longest(usd, eur, fillvalue=(None, None))
            ):
                yield *key, n, *left, *right, left[0] is not None and left[0] == right[
                    0
                ], len(usd) != len(eur)


get_reference_model = cache(ReferenceModel)
