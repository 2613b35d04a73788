"""Parse payloads of any shape into *entries*, each holding one currency's published date and rate.

All shapes are parsed in a single pass over the payloads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    inline_outer,
    lit,
    trunc,
    when,
)

from ratemill.functions.dates import truncate_to_month, to_date
from ratemill.functions.expressions import built_once
from ratemill.functions.numbers import to_number
from ratemill.functions.text import is_blank, trim_to_null
from ratemill.operators.layouts import LAYOUT_PARSERS
from ratemill.operators.payloads import parse_best_attempts, is_successful_fetch
from ratemill.vocabulary import (
    BOTH,
    PAYLOAD_SHAPES,
    PER_CURRENCY_SHAPES,
    PER_DAY_SHAPES,
    REPORT_CURRENCIES,
)

UNANSWERED = "unanswered"
MISSING_RATE = "missing_rate"


def parse_layout_lines(shapes: Sequence[str] | None = None) -> Column:
    """Parse each payload's `body_text` into lines, or return null if no layout parser applies.

    Passing the `shapes` present in the data is only an optimization to keep the query plan small.
    """
    return _parse_lines_by_shape(*(shapes or PAYLOAD_SHAPES))


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Explode payloads that have their source spec and `lines` into one row per entry.

    Adds `month_start`, `entry_no`, `rate_date` and `rate`. An invalid entry also gets a `problem`, and keeps
    its `date_text` and `rate_text`. `currency` holds the entry's currency; the requested one moves to `asked_currency`.
    A payload without entries is preserved as one row with a null `entry_no`.
    """

    def keep_if_invalid(text: Column) -> Column:
        return when(col("problem").isNotNull(), text)

    rate_text = trim_to_null("printed")
    lines = parsed.withColumnRenamed("currency", "asked_currency").select(
        "*", inline_outer("lines")
    )
    return (
        lines.select(
            "*", truncate_to_month("payload_date"), _rate_date().alias("rate_date")
        )
        .select("*", explode_outer("rate_texts").alias("currency", "printed"))
        .withColumn("rate", to_number("printed"))
        .withColumn("problem", _classify_problem())
        .withColumns(
            {
                "date_text": keep_if_invalid(col("date_text")),
                "rate_text": keep_if_invalid(rate_text),
            }
        )
        .drop(
            "body_text",
            "lines",
            "rate_texts",
            "printed",
            "date_format",
            "decimal_style",
        )
    )


def extract_entries(
    payloads: DataFrame, specs: DataFrame, shapes: Sequence[str] | None = None
) -> DataFrame:
    """Extract the entries of each request's best attempt, optionally filtered by `shapes`; see `explode_entries`."""
    return explode_entries(
        parse_best_attempts(payloads, specs, shapes, lines=parse_layout_lines(shapes))
    )


def extract_answered_entries(
    payloads: DataFrame, specs: DataFrame, shapes: Sequence[str] | None = None
) -> DataFrame:
    """Like `extract_entries`, but exclude requests with no successful attempt."""
    return extract_entries(payloads.filter(is_successful_fetch()), specs, shapes)


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that have a valid date and rate."""
    return entries.filter(col("problem").isNull())


def quarantined(entries: DataFrame) -> DataFrame:
    """Return invalid entries and successful payloads with no entries (`entry_no` -1), with the quarantine reason."""
    return entries.filter(col("problem") != UNANSWERED).select(
        "payload_id",
        coalesce("entry_no", lit(-1)).alias("entry_no"),
        coalesce("currency", lit(BOTH)).alias("currency"),
        "source",
        col("problem").alias("reason"),
        "rate_text",
        "date_text",
        "fetched_at",
        "month_start",
    )


def unanswered_requests(entries: DataFrame) -> DataFrame:
    """Return the last attempt of each request that never received HTTP 200."""
    return entries.filter(col("problem") == UNANSWERED).select(
        "source",
        col("asked_currency").alias("currency"),
        "payload_date",
        "page_no",
        col("status").alias("last_status"),
        col("fetched_at").alias("last_fetched_at"),
        "month_start",
    )


def in_payload_month() -> Column:
    """Check whether an entry's date falls in its payload's requested month."""
    return trunc("rate_date", "month") == col("month_start")


@built_once
def _parse_lines_by_shape(*shapes: str) -> Column:
    shape = col("shape")
    currency = col("currency")
    is_unsupported_currency = shape.isin(*PER_CURRENCY_SHAPES) & ~coalesce(
        currency.isin(*REPORT_CURRENCIES), lit(False)
    )
    lines = when(~is_successful_fetch() | is_unsupported_currency, None)
    for shape_name in shapes:
        # HTML UDFs are evaluated for every row, so pass each parser only the bodies of its own shape.
        has_shape = shape == shape_name
        lines = lines.when(
            has_shape,
            LAYOUT_PARSERS[shape_name](when(has_shape, col("body_text")), currency),
        )
    return lines


@built_once
def _rate_date() -> Column:
    is_daily_entry = col("shape").isin(*PER_DAY_SHAPES) & col("entry_no").isNotNull()
    return when(is_daily_entry, col("payload_date")).otherwise(to_date("date_text"))


@built_once
def _classify_problem() -> Column:
    return (
        when(~is_successful_fetch(), UNANSWERED)
        .when(col("shape").isNull(), "unknown_source")
        .when(col("entry_no").isNull(), "no_entries")
        .when(col("rate_date").isNull(), "bad_date")
        .when(
            col("rate").isNull(),
            when(is_blank("printed"), MISSING_RATE).otherwise("bad_number"),
        )
    )
