"""Data quality audits for landed pages. Each detects one kind of silent scraping failure."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from ratemill.functions import html
from ratemill.functions.dates import (
    DATE_FORMATS,
    parse_date_with_format,
    truncate_to_month,
    to_date,
)
from ratemill.functions.expressions import value_for_currency
from ratemill.functions.html import Elements
from ratemill.functions.json import top_level_field
from ratemill.functions.numbers import to_number
from ratemill.functions.text import is_blank
from ratemill.jobs import job
from ratemill.operators.entries import extract_answered_entries, parse_layout_lines
from ratemill.operators.layouts import (
    DAILY_TABLE_CELLS,
    DAILY_TABLE_ROWS,
    JSON_RATE_KEY,
    PAGED_CLASS_CLASSES,
    table_rows,
)
from ratemill.operators.ordering import (
    WindowSum,
    with_window_columns,
    row_number,
    whole,
)
from ratemill.operators.payloads import (
    parse_current_pages,
    is_successful_fetch,
    with_body_text,
    with_source_spec,
)
from ratemill.operators.reports import build_filled_csv_days
from ratemill.operators.skew import build_skew_condition, repartition_small_input
from ratemill.sources.landing import LandingZone
from ratemill.vocabulary import (
    BOTH,
    CLASS_CELLS,
    DAILY_TABLE,
    EUR,
    JSON_RATE,
    LABELLED_PAGE,
    LONG_CSV,
    PAGED_CLASS,
    PAGED_TABLE,
    RANGE_TABLE,
    SOURCE_MONTH_KEYS,
    USD,
)
from ratemill.workspace import stage

# CSS classes, attributes and labels used by the publishers' date pickers, currency menus and pagination controls.
PICKER_CLASSES = {
    "picker": "xdsoft_datetimepicker",
    "month": "xdsoft_option",
    "day": "xdsoft_date",
}
PICKER_MONTH_ATTRIBUTES = {"month": "data-value", "day": "data-month"}
MENU_CHOICE_CLASS = "selected"
MENU_LABELS = {USD: "1 US Dollar", EUR: "1 Euro"}
NEXT_LINK_CLASS = "page-next"
PAGER_CLASSES = {"button": "paginate_button", "next": "next", "off": "disabled"}


def _load_current_pages(
    spark: SparkSession, input_dir: str, *shapes: str, **parse_exprs: Column
) -> DataFrame:
    landing = LandingZone(spark, input_dir)
    return parse_current_pages(landing.payloads, landing.specs, shapes, **parse_exprs)


def _entries(spark: SparkSession, input_dir: str, *shapes: str) -> DataFrame:
    landing = LandingZone(spark, input_dir)
    return extract_answered_entries(landing.payloads, landing.specs, shapes)


def _first_index_of(values: Column, target: Column | str) -> Column:
    """Return the zero-based index of the first element equal to `target`, or null if there is none."""
    return nullif(array_position(values, target).cast("int") - 1, lit(-1))


@job
def json_payload_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count JSON responses by source, month and parse outcome, including superseded responses."""
    landing = LandingZone(spark, input_dir)
    successful = landing.payloads.filter(is_successful_fetch())
    responses = repartition_small_input(
        with_source_spec(successful, landing.specs, [JSON_RATE]),
        "payload_id",
        read_from=successful,
    )
    outcome = (
        when(is_blank("body_text"), "empty")
        .when(~col("rate.is_object"), "not_an_object")
        .when(~col("rate.is_present"), "no_rate")
        .when(col("rate.number").isNotNull(), "number")
        .when(to_number("rate.string").isNotNull(), "numeric_text")
        .otherwise("bad_value")
    )
    return (
        with_body_text(responses)
        .withColumn("rate", top_level_field("body_text", JSON_RATE_KEY))
        .select(
            "payload_id",
            "source",
            truncate_to_month("payload_date"),
            outcome.alias("outcome"),
        )
        .groupBy(*SOURCE_MONTH_KEYS, "outcome")
        .agg(
            count_distinct("payload_id").alias("n_payloads"),
            F.min("payload_id").alias("example_id"),
        )
    )


@job
def layout_drift_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find daily tables where parsing by row position returns the wrong currency or no rate."""
    pages = _load_current_pages(
        spark, input_dir, DAILY_TABLE, rows=table_rows("body_text")
    )
    codes = transform("rows", lambda cells: get(cells, DAILY_TABLE_CELLS["code"]))
    min_cell_count = least(
        *(zeroifnull(array_size(get("rows", row))) for row in DAILY_TABLE_ROWS.values())
    )
    usd_matches, eur_matches = (
        get(codes, row).eqNullSafe(code) for code, row in DAILY_TABLE_ROWS.items()
    )
    problem = (
        when(min_cell_count == 0, "no_rows")
        .when(~(usd_matches & eur_matches), "wrong_currency")
        .when(min_cell_count <= DAILY_TABLE_CELLS["rate"], "short_row")
    )
    return pages.filter(problem.isNotNull()).select(
        *("payload_id", "source", "payload_date"),
        problem.alias("problem"),
        _first_index_of(codes, USD).alias("usd_row"),
        _first_index_of(codes, EUR).alias("eur_row"),
        size("rows").alias("n_rows"),
    )


@html.html_udf(
    "struct<n_pickers: int, month: array<{0}>, day: array<{0}>>".format(
        "struct<text: string, month: string>"
    )
)
def _extract_date_picker(page: Elements) -> pa.Array:
    def extract_options(kind: str, tag: str | None) -> pa.Array:
        elements = page.find(tag, PICKER_CLASSES[kind])
        return elements.each(
            lambda el: html.to_struct_array(
                text=el.text(), month=el.attribute(PICKER_MONTH_ATTRIBUTES[kind])
            )
        )

    n_pickers = page.find(css_class=PICKER_CLASSES["picker"]).count()
    return html.to_struct_array(
        n_pickers=n_pickers,
        month=extract_options("month", "div"),
        day=extract_options("day", None),
    )


@job
def date_picker_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag pages where clicking the first date picker cell for the requested day would select the wrong month.

    Date pickers use zero-based months and pad their first week with the last days of the previous month.
    """
    pages = _load_current_pages(
        spark, input_dir, LABELLED_PAGE, picker=_extract_date_picker("body_text")
    )
    month = (F.month("payload_date") - 1).cast("string")
    day = F.day("payload_date").cast("string")
    cell_no = _first_index_of(col("picker.day.text"), day)
    cell_month = get("picker.day.month", cell_no)
    return pages.filter(col("picker.n_pickers") > 0).select(
        *("payload_id", "source", "payload_date"),
        get(
            "picker.month.text", _first_index_of(col("picker.month.month"), month)
        ).alias("month_option"),
        cell_no.alias("cell_no"),
        cell_month.alias("cell_month"),
        (cell_month != month).alias("wrong_month"),
    )


@html.html_udf("struct<choices: array<string>, n_rows: int>")
def _extract_currency_menu(page: Elements) -> pa.Array:
    return html.to_struct_array(
        choices=page.find("li", MENU_CHOICE_CLASS).each(Elements.text),
        n_rows=page.find(css_class=PAGED_CLASS_CLASSES["row"]).count(),
    )


@job
def currency_menu_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag pages that were saved before the site had switched to the requested currency."""
    return validate_currency_menus(spark, input_dir).drop("payload_date")


def validate_currency_menus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the selected currency with the requested one for each current page that has a currency menu."""
    pages = _load_current_pages(
        spark, input_dir, PAGED_CLASS, menu=_extract_currency_menu("body_text")
    )
    label = get("menu.choices", 0)
    shown_currency = coalesce(
        *(when(label == text, code) for code, text in MENU_LABELS.items())
    )
    verdict = when(shown_currency == col("currency"), "ok").when(
        shown_currency != col("currency"), "wrong_currency"
    )
    return pages.select(
        *("payload_id", "source", "currency", "payload_date"),
        label.alias("shown_label"),
        shown_currency.alias("shown_currency"),
        verdict.otherwise("unknown").alias("verdict"),
        "menu.n_rows",
    )


@html.html_udf("boolean")
def _has_next_page(page: Elements) -> pa.Array:
    buttons = page.find("li", PAGER_CLASSES["button"])
    enabled = buttons.where(
        buttons.has_class(PAGER_CLASSES["next"])
        & ~buttons.has_class(PAGER_CLASSES["off"])
    )
    return pa.array(page.find("a", NEXT_LINK_CLASS).count() + enabled.count() > 0)


@job
def pagination_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each paginated listing for missing pages, an unfetched last page and overlapping dates."""
    shapes = (PAGED_CLASS, PAGED_TABLE)
    listing_keys = ("source", "payload_date", "currency")
    pages = stage(
        _load_current_pages(
            spark,
            input_dir,
            *shapes,
            lines=parse_layout_lines(shapes),
            has_more=_has_next_page("body_text"),
        )
        .fillna({"currency": BOTH})
        .select(
            *listing_keys,
            "page_no",
            "has_more",
            array_distinct(
                array_compact(transform("lines.date_text", lambda text: to_date(text)))
            ).alias("days"),
        )
    )
    page_stats = pages.groupBy(*listing_keys).agg(
        count("*").alias("n_pages"),
        count_distinct(when(col("page_no") >= 1, col("page_no"))).alias("n_numbered"),
        F.max(struct("page_no", "has_more")).alias("last"),
    )
    pages_per_day = (
        pages.select(*listing_keys, explode("days").alias("day"))
        .groupBy(*listing_keys, "day")
        .count()
    )
    overlaps = (
        pages_per_day.filter(col("count") > 1)
        .groupBy(*listing_keys)
        .agg(count("*").alias("n_overlaps"))
    )
    return page_stats.join(overlaps, list(listing_keys), "left").select(
        *listing_keys,
        col("n_pages").cast("int"),
        col("last.page_no").alias("last_page"),
        (greatest("last.page_no", lit(0)) - col("n_numbered"))
        .cast("int")
        .alias("n_missing"),
        "last.has_more",
        zeroifnull("n_overlaps").cast("int").alias("n_overlap_dates"),
    )


@job
def ordinal_zip_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair the USD and EUR listings by row position and flag pairs with mismatched dates.

    These mismatches are why the reports align the currencies by date.
    """
    shapes = (CLASS_CELLS, PAGED_CLASS)
    listing_keys = ("source", "payload_date")
    entries = _entries(spark, input_dir, *shapes).filter(col("entry_no").isNotNull())
    entries = stage(
        entries.select(
            *listing_keys, "currency", "page_no", "entry_no", "rate_date", "rate"
        )
    )
    is_skewed = build_skew_condition(entries, listing_keys)
    numbered = with_window_columns(
        entries,
        [*listing_keys, "currency"],
        ["page_no", "entry_no"],
        is_skewed,
        place=row_number(),
    )
    pivot_columns = {
        "usd_date": value_for_currency(USD, "rate_date"),
        "usd_rate": value_for_currency(USD),
        "eur_date": value_for_currency(EUR, "rate_date"),
        "eur_rate": value_for_currency(EUR),
    }
    pairs = numbered.groupBy(
        *listing_keys, (col("place") - 1).cast("int").alias("pair_no")
    ).agg(
        *(F.max(value).alias(name) for name, value in pivot_columns.items()),
        (count("*") == 1).alias("is_single"),
    )
    pairs_with_counts = with_window_columns(
        pairs,
        listing_keys,
        ["pair_no"],
        is_skewed,
        n_single=WindowSum(col("is_single").cast("int"), whole),
    )
    same_day = coalesce(col("usd_date") == col("eur_date"), lit(False)).alias(
        "same_day"
    )
    return pairs_with_counts.select(
        *listing_keys,
        "pair_no",
        *pivot_columns,
        same_day,
        (col("n_single") > 0).alias("ragged"),
    )


@job
def infer_date_format(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each source's date format from all of its monthly tables and compare it with the declared format.

    A string matches a format if it parses to a date in the requested month. This distinguishes day-first from
    month-first formats.
    """
    pages = _load_current_pages(
        spark, input_dir, RANGE_TABLE, lines=parse_layout_lines([RANGE_TABLE])
    )
    date_texts = pages.select(
        "source",
        "date_format",
        truncate_to_month("payload_date"),
        explode("lines.date_text").alias("text"),
    )
    match_counts = (
        count_if(
            truncate_to_month(parse_date_with_format("text", fmt)) == col("month_start")
        )
        for fmt in DATE_FORMATS
    )
    format_scores = date_texts.groupBy("source", "date_format").agg(
        count("*").alias("n_texts"), array(*match_counts).alias("votes")
    )
    max_matches = array_max("votes")
    best_format = when(
        max_matches > 0,
        get(lit(list(DATE_FORMATS)), _first_index_of(col("votes"), max_matches)),
    )
    matches_declared = best_format.eqNullSafe(col("date_format")).alias("agrees")
    return format_scores.select(
        "source",
        "n_texts",
        best_format.alias("best_format"),
        max_matches.alias("n_fitting"),
        matches_declared,
    )


@job
def trim_vs_clip_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find long CSV months where trimming the padding drops in-month days, and compare trimmed and untrimmed means.

    The report drops the first and last day of a download. That is safe only if both are padding,
    which is not the case when a day adjacent to the month was a holiday.
    """
    days = build_filled_csv_days(_entries(spark, input_dir, LONG_CSV))
    is_interior_day = ~col("is_pool_end")
    monthly_stats = days.groupBy(*SOURCE_MONTH_KEYS).agg(
        count("*").cast("int").alias("n_clipped"),
        count_if(is_interior_day).cast("int").alias("n_trimmed"),
        avg("usd_rate").alias("clipped_usd"),
        avg("eur_rate").alias("clipped_eur"),
        avg(when(is_interior_day, col("usd_rate"))).alias("trimmed_usd"),
        avg(when(is_interior_day, col("eur_rate"))).alias("trimmed_eur"),
    )
    return monthly_stats.filter(col("n_trimmed") < col("n_clipped"))
