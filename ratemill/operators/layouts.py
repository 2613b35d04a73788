"""Layout parsers that extract dates and rates from each payload shape.

A parser converts a payload's text into an array of *lines*. A line has a position (`entry_no`), a
`date_text` and a map of `rate_texts` by currency. To support a new shape, write its parser and register it
in `LAYOUT_PARSERS`.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    create_map,
    get,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ratemill import vocabulary
from ratemill.functions import csv, html
from ratemill.functions.expressions import built_once, let
from ratemill.functions.html import Elements
from ratemill.functions.json import top_level_field
from ratemill.vocabulary import EUR, REPORT_CURRENCIES, USD

# Zero-based positions, CSS classes and keys that locate dates and rates in published payloads.
DAILY_TABLE_ROWS = {USD: 1, EUR: 2}
DAILY_TABLE_CELLS = {"code": 1, "rate": 4}
RANGE_TABLE_CELLS = {"date": 0, USD: 2, EUR: 4}
LABELLED_PAGE_CLASSES = {"cell": "text-right", "rate": "currency_exchange"}
CLASS_CELLS_CLASSES = {"date": "stat-center", "rate": "stat-right"}
PAGED_CLASS_CLASSES = {"row": "table_row", "date": "valuta", "rate": "kod"}
PAGED_TABLE_CLASS = "table"
PAGED_TABLE_CELLS = {"date": 1, USD: 2, EUR: 3}
JSON_RATE_KEY = "Cur_OfficialRate"
WIDE_CSV_FIELDS = {"date": 0, EUR: 1, USD: 2}
LONG_CSV_FIELDS = {"date": 0, "name": 1, "code": 2, "rate": 4}


def cell_texts(row: Elements) -> pa.Array:
    return row.find("td").each(Elements.text)


@html.html_udf("array<array<string>>")
def table_rows(page: Elements) -> pa.Array:
    """Extract the cell texts of every table row on a page. Header rows yield empty arrays."""
    return page.find("tr").each(cell_texts)


@html.html_udf("array<struct<labels: array<string>, rate_text: string>>")
def labelled_rates(page: Elements) -> pa.Array:
    """Extract the rates of a labelled page in document order, each with the texts of the cells to its left."""
    cell_class = LABELLED_PAGE_CLASSES["cell"]
    rate_class = LABELLED_PAGE_CLASSES["rate"]
    spans = page.find("span", rate_class)
    rates = spans.where(
        spans.is_exactly("span", rate_class)
        & spans.parent().is_exactly("td", cell_class)
    )
    return rates.each(
        lambda rate: html.to_struct_array(
            labels=rate.parent().earlier_siblings("td").each(Elements.text),
            rate_text=rate.text(),
        )
    )


@html.html_udf("array<array<string>>")
def _extract_listing_rows(page: Elements) -> pa.Array:
    bodies, rows = page.find("tbody"), page.find("tr")
    listings = bodies.where(bodies.is_inside(page.find("table", PAGED_TABLE_CLASS)))
    return rows.where(rows.is_inside(listings)).each(cell_texts)


@html.html_udf("struct<date: array<string>, rate: array<string>>")
def _extract_cells_by_class(page: Elements) -> pa.Array:
    return _extract_texts_by_class(page, "td", CLASS_CELLS_CLASSES)


@html.html_udf("array<struct<date: array<string>, rate: array<string>>>")
def _extract_rows_by_class(page: Elements) -> pa.Array:
    rows = page.find(css_class=PAGED_CLASS_CLASSES["row"])
    return rows.each(
        lambda row: _extract_texts_by_class(row, None, PAGED_CLASS_CLASSES)
    )


def _extract_texts_by_class(
    container: Elements, tag: str | None, classes: Mapping[str, str]
) -> pa.Array:
    return html.to_struct_array(
        **{
            key: container.find(tag, classes[key]).each(Elements.text)
            for key in ("date", "rate")
        }
    )


def _build_line(
    entry_no: Column | int,
    date_text: Column | None,
    *currencies_and_texts: Column | str
) -> Column:
    return struct(
        lit(entry_no).alias("entry_no"),
        lit(date_text).cast("string").alias("date_text"),
        create_map(*map(lit, currencies_and_texts)).alias("rate_texts"),
    )


def _parse_lines_by_position(rows: Column, positions: Mapping[str, int]) -> Column:
    """Parse each non-empty row into one line with both currencies."""

    def parse_row(cells: Column, entry_no: Column) -> Column:
        date, usd, eur = (get(cells, positions[key]) for key in ("date", USD, EUR))
        return _build_line(entry_no, date, USD, usd, EUR, eur)

    return transform(F.filter(rows, lambda cells: size(cells) > 0), parse_row)


def _parse_daily_table(body_text: Column, currency: Column) -> Column:
    def build_lines(rows: Column) -> Column:
        usd_row, eur_row = (get(rows, DAILY_TABLE_ROWS[code]) for code in (USD, EUR))
        usd, eur = (get(row, DAILY_TABLE_CELLS["rate"]) for row in (usd_row, eur_row))
        return when(
            (size(usd_row) > 0) & (size(eur_row) > 0),
            array(_build_line(0, None, USD, usd, EUR, eur)),
        )

    return let(table_rows(body_text), build_lines)


def _parse_range_table(body_text: Column, currency: Column) -> Column:
    return _parse_lines_by_position(table_rows(body_text), RANGE_TABLE_CELLS)


def _parse_labelled_page(body_text: Column, currency: Column) -> Column:
    def find_first_rate(rates: Column, code: str) -> Column:
        return get(
            F.filter(rates, lambda rate: array_contains(rate["labels"], code)), 0
        )["rate_text"]

    def build_lines(pair: Column) -> Column:
        usd, eur = pair[0], pair[1]
        return when(
            usd.isNotNull() & eur.isNotNull(),
            array(_build_line(0, None, USD, usd, EUR, eur)),
        )

    pair = let(
        labelled_rates(body_text),
        lambda rates: array(find_first_rate(rates, USD), find_first_rate(rates, EUR)),
    )
    return let(pair, build_lines)


def _parse_class_cells(body_text: Column, currency: Column) -> Column:
    def zip_cells(cells: Column) -> Column:
        return zip_with(
            cells["date"], cells["rate"], lambda date, rate: array(date, rate)
        )

    return transform(
        let(_extract_cells_by_class(body_text), zip_cells),
        lambda pair, i: _build_line(i, pair[0], currency, pair[1]),
    )


def _parse_paged_class(body_text: Column, currency: Column) -> Column:
    def parse_row(row: Column, entry_no: Column) -> Column:
        return _build_line(entry_no, get(row["date"], 0), currency, get(row["rate"], 0))

    return transform(_extract_rows_by_class(body_text), parse_row)


def _parse_paged_table(body_text: Column, currency: Column) -> Column:
    return _parse_lines_by_position(_extract_listing_rows(body_text), PAGED_TABLE_CELLS)


@built_once
def json_rate_text(body_text: Column | str) -> Column:
    """Extract the rate from a JSON response as text. JSON numbers round-trip exactly in every decimal style."""
    field = top_level_field(body_text, JSON_RATE_KEY)
    return let(
        field, lambda rate: coalesce(rate["string"], rate["number"].cast("string"))
    )


def _parse_json_rate(body_text: Column, currency: Column) -> Column:
    return array(_build_line(0, None, currency, json_rate_text(body_text)))


def _parse_wide_csv(body_text: Column, currency: Column) -> Column:
    return F.filter(
        _parse_lines_by_position(csv.records(body_text), WIDE_CSV_FIELDS),
        lambda line: line["entry_no"] > 0,
    )


def _parse_long_csv(body_text: Column, currency: Column) -> Column:
    def parse_record(fields: Column, entry_no: Column) -> Column:
        date, code, rate = (
            get(fields, LONG_CSV_FIELDS[key]) for key in ("date", "code", "rate")
        )
        return when(
            code.isin(*REPORT_CURRENCIES), _build_line(entry_no, date, code, rate)
        )

    return array_compact(transform(csv.records(body_text), parse_record))


# Each parser takes a payload's body text and the requested currency.
LAYOUT_PARSERS: dict[str, Callable[[Column, Column], Column]] = {
    vocabulary.DAILY_TABLE: _parse_daily_table,
    vocabulary.RANGE_TABLE: _parse_range_table,
    vocabulary.LABELLED_PAGE: _parse_labelled_page,
    vocabulary.CLASS_CELLS: _parse_class_cells,
    vocabulary.PAGED_CLASS: _parse_paged_class,
    vocabulary.PAGED_TABLE: _parse_paged_table,
    vocabulary.JSON_RATE: _parse_json_rate,
    vocabulary.WIDE_CSV: _parse_wide_csv,
    vocabulary.LONG_CSV: _parse_long_csv,
}
