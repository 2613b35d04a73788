"""Jobs that extract text, table rows and quotes from landed payloads, preserving lineage to the source page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    flatten,
    get,
    inline,
    length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from ratemill.functions.dates import truncate_to_month
from ratemill.functions.expressions import let
from ratemill.functions.numbers import to_number
from ratemill.functions.text import REPLACEMENT_CHARACTER
from ratemill.jobs import job
from ratemill.operators.entries import (
    extract_answered_entries,
    in_payload_month,
    quarantined,
    filter_valid_entries,
)
from ratemill.operators.layouts import DAILY_TABLE_CELLS, labelled_rates, table_rows
from ratemill.operators.payloads import (
    best_attempts,
    parse_current_pages,
    is_successful_fetch,
    with_body_text,
)
from ratemill.operators.skew import repartition_small_input
from ratemill.plans.harvest import QUARANTINE
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import Store, Table
from ratemill.vocabulary import (
    CURRENCY_CODE_PATTERN,
    DAILY_TABLE,
    LABELLED_PAGE,
    PAGED_TABLE,
    PAYLOAD_SHAPES,
    RANGE_TABLE,
    REQUEST_KEYS,
)

DECODED = Table("decoded_payloads", order=("payload_date", "page_no"))
QUOTES = Table("extracted_quotes", order=("payload_id", "entry_no"))


@job
def decode_payloads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest successful payload for each request as Unicode text, flagging those with invalid bytes."""
    successful_fetches = LandingZone(spark, input_dir).payloads.filter(
        is_successful_fetch()
    )
    decoded = with_body_text(
        best_attempts(repartition_small_input(successful_fetches, *REQUEST_KEYS))
    ).select(
        "payload_id",
        *REQUEST_KEYS,
        "body_text",
        length("body_text").alias("n_chars"),
        col("body_text").contains(REPLACEMENT_CHARACTER).alias("damaged"),
        truncate_to_month("payload_date"),
    )
    return Store.open(spark, output_dir)[DECODED].overwrite(decoded).drop("month_start")


@job
def extract_quotes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid USD and EUR entries from all payload shapes to a single long-format quotes table.

    No averaging, filling or date filtering is applied; `in_month` distinguishes the requested month from padding.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    quotes = filter_valid_entries(
        extract_answered_entries(landing.payloads, landing.specs, PAYLOAD_SHAPES)
    ).select(
        *(
            "payload_id",
            "entry_no",
            "currency",
            "source",
            "page_no",
            "rate_date",
            "rate",
        ),
        in_payload_month().alias("in_month"),
        "month_start",
    )
    return store[QUOTES].overwrite(quotes).drop("month_start")


@job
def quarantine_entries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every entry and page rejected by `extract_quotes`, and write counts by source and reason."""
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    stored = store[QUARANTINE].overwrite(
        quarantined(extract_answered_entries(landing.payloads, landing.specs))
    )
    store.save(
        "quarantine_counts",
        stored.groupBy("source", "reason").agg(count("*").alias("n_entries")),
    )
    return stored.drop("date_text", "fetched_at", "month_start")


@job
def html_table_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each HTML table row on the tabular pages into an array of cleaned cell strings.

    `row_no` indexes all rows on the page, including header rows, which have no cells and are filtered out.
    """
    landing = LandingZone(spark, input_dir)
    shapes = [DAILY_TABLE, RANGE_TABLE, PAGED_TABLE]
    pages = parse_current_pages(
        landing.payloads, landing.specs, shapes, rows=table_rows("body_text")
    )
    rows = pages.select(
        "payload_id", "source", posexplode("rows").alias("row_no", "cells")
    )
    return rows.filter(size("cells") > 0).select(
        "payload_id", "row_no", "source", "cells"
    )


@job
def all_currency_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract quotes for every three-letter currency code on the daily pages, keeping its first rate per page."""
    landing = LandingZone(spark, input_dir)
    is_table = col("shape") == DAILY_TABLE
    text = col("body_text")

    def build_quote(code: Column, rate_text: Column) -> Column:
        return struct(code.alias("currency"), rate_text.alias("rate_text"))

    def extract_row_quote(cells: Column) -> Column:
        return build_quote(
            get(cells, DAILY_TABLE_CELLS["code"]), get(cells, DAILY_TABLE_CELLS["rate"])
        )

    def extract_labelled_quotes(rate: Column) -> Column:
        return transform(
            rate["labels"], lambda label: build_quote(label, rate["rate_text"])
        )

    table_quotes = transform(table_rows(when(is_table, text)), extract_row_quote)
    labelled_quotes = flatten(
        transform(labelled_rates(when(~is_table, text)), extract_labelled_quotes)
    )
    candidates = F.filter(
        when(is_table, table_quotes).otherwise(labelled_quotes),
        lambda quote: quote["currency"].rlike(CURRENCY_CODE_PATTERN),
    )
    pages = parse_current_pages(
        landing.payloads, landing.specs, [DAILY_TABLE, LABELLED_PAGE], offers=candidates
    )
    quotes = pages.drop("currency").select(
        "*", inline(let(col("offers"), _first_per_currency))
    )
    rate_date = col("payload_date").alias("rate_date")
    rate = to_number("rate_text").alias("rate")
    return quotes.select(
        "payload_id", "currency", "source", rate_date, "rate_text", rate
    )


def _first_per_currency(offers: Column) -> Column:
    def deduplicate(codes: Column) -> Column:
        return transform(
            array_distinct(codes), lambda code: offers[array_position(codes, code) - 1]
        )

    return let(offers["currency"], deduplicate)
