"""Parse spreadsheets of monthly figures whose column names span three header rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from ratemill.functions.dates import date_text, to_date
from ratemill.functions.numbers import to_number
from ratemill.functions.text import is_blank, trim_whitespace, trim_to_null
from ratemill.operators.ordering import top_n_per_group
from ratemill.operators.skew import skew_aware_join, repartition_small_input
from ratemill.sources.xlsx import DATE, NUMBER, TEXT
from ratemill.vocabulary import MONTHLY_GRID
from ratemill.workspace import stage

DOWNLOAD_KEYS = ("source", "fetched_at")

# The first line of a published sheet is its title, so the grid starts on the second.
FIRST_GRID_LINE = 2

# Zero-based row indices in a published sheet, and the columns required for the twelve-month table.
CURRENCY_ROW = 0
MEASURE_ROW = 2
FIRST_DATA_ROW = 3
NAME_SEPARATOR = " - "
YEAR_TABLE_COLUMNS = {
    "usd_end": "US Dollar - End of Month",
    "usd_average": "US Dollar - Monthly Average",
    "eur_end": "EURO - End of Month",
    "eur_average": "EURO - Monthly Average",
}
YEAR_TABLE_ROWS = 12


def get_downloads(
    grids: DataFrame, specs: DataFrame, latest_only: bool = False
) -> DataFrame:
    """Return one row per download of a `monthly_grid` source, with its ordered `column_names` and formats."""
    # A download without header rows is still included and supersedes earlier ones. Finding it scans no cell data.
    headers = grids.filter(col("row_no").isin(CURRENCY_ROW, MEASURE_ROW))
    header_rows = headers.unionByName(
        grids.select(*DOWNLOAD_KEYS).distinct(), allowMissingColumns=True
    )
    formats = specs.filter(col("shape") == MONTHLY_GRID).select(
        "source", "date_format", "decimal_style"
    )
    downloads = (
        skew_aware_join(header_rows, formats, ["source"], ["fetched_at"])
        .groupBy(*DOWNLOAD_KEYS, "date_format", "decimal_style")
        .agg(
            _header_row(CURRENCY_ROW).alias("currencies"),
            _header_row(MEASURE_ROW).alias("measures"),
        )
    )
    if latest_only:
        downloads = top_n_per_group(downloads, ["source"], [desc("fetched_at")]).drop(
            "rank"
        )
    names = column_names(col("currencies"), col("measures"))
    return stage(
        downloads.withColumn("column_names", names).drop("currencies", "measures")
    )


def number_grid_rows(lines: DataFrame) -> DataFrame:
    """Convert sheet line numbers to zero-based grid row numbers, dropping the title line."""
    row_no = (col("line_no") - FIRST_GRID_LINE).try_cast("int")
    return lines.withColumn("row_no", row_no).filter(col("row_no") >= 0).drop("line_no")


def extract_file_headers(rows: DataFrame) -> DataFrame:
    """Return the `column_names` of each `file_id` that has header rows."""
    grouped_headers = rows.filter(
        col("row_no").isin(CURRENCY_ROW, MEASURE_ROW)
    ).groupBy("file_id")
    headers = grouped_headers.agg(
        _header_row(CURRENCY_ROW).alias("currencies"),
        _header_row(MEASURE_ROW).alias("measures"),
    )
    return headers.select(
        "file_id",
        column_names(col("currencies"), col("measures")).alias("column_names"),
    )


def _header_row(row_no: int) -> Column:
    return F.max(when(col("row_no") == row_no, col("cells")))


def column_names(currencies: Column, measures: Column) -> Column:
    """Flatten two header rows into names such as `EURO - Monthly Average`, null where there is none.

    A merged currency heading fills only its first cell, so it is carried right up to the next heading.
    """
    headings = aggregate(
        transform(
            measures, lambda _, position: trim_to_null(get(currencies, position))
        ),
        array().cast("array<string>"),
        lambda acc, heading: array_append(
            acc, coalesce(heading, try_element_at(acc, lit(-1)))
        ),
    )

    def build_name(heading: Column, position: Column) -> Column:
        return when(
            position > 0,
            concat(heading, lit(NAME_SEPARATOR), trim_to_null(measures[position])),
        )

    return transform(headings, build_name)


def extract_data_rows(grids: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the rows of `downloads` whose first cell parses as a `period`. Rows are not deduplicated."""
    data_rows = repartition_small_input(
        grids.filter(col("row_no") >= FIRST_DATA_ROW), "source", "row_no"
    )
    with_period = skew_aware_join(
        data_rows, downloads, DOWNLOAD_KEYS, ["row_no"]
    ).withColumn("period", to_date(get("cells", 0)))
    return with_period.filter(col("period").isNotNull())


def unpivot_cells(rows: DataFrame) -> DataFrame:
    """Unpivot `extract_data_rows` output to one row per non-blank cell of a named column, parsed as `figure`."""
    cells = rows.select(
        *DOWNLOAD_KEYS,
        "row_no",
        "period",
        "decimal_style",
        posexplode(arrays_zip("column_names", "cells")).alias("col_no", "named"),
    )
    name = col("named.column_names")
    text = col("named.cells")
    return cells.filter(name.isNotNull() & ~is_blank(text)).select(
        *DOWNLOAD_KEYS,
        "row_no",
        "col_no",
        "period",
        name.alias("column_name"),
        trim_whitespace(text).alias("cell_text"),
        to_number(text).alias("figure"),
    )


def missing_column_names() -> Column:
    """Return the names required for the twelve-month table that are missing from `column_names`."""
    required = lit(list(YEAR_TABLE_COLUMNS.values()))
    return array_except(required, coalesce("column_names", array())).alias(
        "lacking_columns"
    )


def lacking_columns(downloads: DataFrame) -> DataFrame:
    """Return the downloads missing columns required for the twelve-month table, with the missing names."""
    return downloads.select(*DOWNLOAD_KEYS, missing_column_names()).filter(
        size("lacking_columns") > 0
    )


def build_year_table(grids: DataFrame, latest_downloads: DataFrame) -> DataFrame:
    """Return the last twelve rows with all four required cells populated from each source's latest download."""
    rows = extract_data_rows(grids, latest_downloads).withColumn(
        "file_id", lit(None).cast("long")
    )
    return _last_complete_rows(rows, lambda position: to_number(get("cells", position)))


def build_file_year_table(rows: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Like `build_year_table`, for the `number_grid_rows` output of each source's selected file, with cell `kinds`.

    Only text cells are parsed with the source's formats. Date and number cells are cast from their stored values.
    """

    def parse_cell(
        position: Column,
        expected_kind: str,
        cast_native: Callable,
        parse_text: Callable,
    ) -> Column:
        cell = get("cells", position)
        cell_kind = get("kinds", position)
        return when(cell_kind == expected_kind, cast_native(cell)).when(
            cell_kind == TEXT, parse_text(cell)
        )

    def parse_number_at(position: Column) -> Column:
        return parse_cell(
            position, NUMBER, lambda cell: cell.try_cast("double"), to_number
        )

    data_rows = skew_aware_join(
        rows.filter(col("row_no") >= FIRST_DATA_ROW),
        selected_files,
        ["file_id"],
        ["row_no"],
    )
    with_period = data_rows.withColumn(
        "period", parse_cell(lit(0), DATE, lambda cell: cell.try_cast("date"), to_date)
    )
    return _last_complete_rows(
        with_period.filter(col("period").isNotNull()), parse_number_at
    )


def _last_complete_rows(
    rows: DataFrame, parse_number_at: Callable[[Column], Column]
) -> DataFrame:
    positions = {
        key: array_position("column_names", name).cast("int") - 1
        for key, name in YEAR_TABLE_COLUMNS.items()
    }
    complete_rows = rows.withColumns(positions).filter(
        ~greatest(*(is_blank(get("cells", key)) for key in positions))
    )
    value_cols = (parse_number_at(col(key)).alias(key) for key in positions)
    parsed = complete_rows.select(
        "source",
        "row_no",
        "file_id",
        "period",
        date_text("period").alias("period_text"),
        *value_cols,
    )
    return top_n_per_group(
        parsed.distinct(), ["source"], [desc("row_no")], YEAR_TABLE_ROWS
    ).drop("rank")
