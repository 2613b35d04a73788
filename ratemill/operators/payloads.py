"""Select and parse the best fetch attempt for each request."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, last_day, lit, when

from ratemill.functions.text import decode_body
from ratemill.operators.ordering import top_n_per_group
from ratemill.operators.skew import (
    repartition_large_input,
    is_small,
    skew_aware_join,
    repartition_small_input,
)
from ratemill.vocabulary import HTTP_OK, REQUEST_KEYS

FETCH_ORDER = ("fetched_at", "payload_id")


def is_successful_fetch() -> Column:
    """Check whether an attempt returned HTTP 200. Timeouts have a null status and count as failures."""
    return col("status").eqNullSafe(HTTP_OK)


def filter_month_range(
    payloads: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Filter `payload_date` to the full months from `start_date` to `end_date`. The filter is pushed down to the scan."""
    return payloads.filter(
        col("payload_date").between(start_date.replace(day=1), last_day(lit(end_date)))
    )


def with_source_spec(
    payloads: DataFrame, specs: DataFrame, shapes: Sequence[str] | None = None
) -> DataFrame:
    """Add each payload's `shape`, `date_format` and `decimal_style`.

    If `shapes` is given, keep only sources with those shapes. Otherwise, also keep unknown sources, with null specs.
    """
    formats = specs.select("source", "shape", "date_format", "decimal_style")
    if shapes is None:
        return skew_aware_join(payloads, formats, ["source"], ["payload_id"], "left")
    return skew_aware_join(
        payloads, formats.filter(col("shape").isin(*shapes)), ["source"], ["payload_id"]
    )


def with_body_text(payloads: DataFrame) -> DataFrame:
    """Replace `body` and `charset` with the decoded `body_text`."""
    return payloads.withColumn("body_text", decode_body("body", "charset")).drop(
        "body", "charset"
    )


def best_attempts(attempts: DataFrame) -> DataFrame:
    """Return each request's latest successful attempt, or its latest attempt if none succeeded."""
    return top_n_per_group(
        attempts,
        REQUEST_KEYS,
        [is_successful_fetch().desc(), desc("fetched_at"), desc("payload_id")],
    ).drop("rank")


def deduplicate_attempts(payloads: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return distinct fetch attempts with only their request keys, `fetched_at`, `payload_id` and `extra_cols`."""
    return payloads.select(*REQUEST_KEYS, *FETCH_ORDER, *extra_cols).distinct()


def parse_best_attempts(
    payloads: DataFrame,
    specs: DataFrame,
    shapes: Sequence[str] | None = None,
    **parsed_cols: Column
) -> DataFrame:
    """Return the `best_attempts` with their source spec, replacing `body_text` with the `parsed_cols` derived from it.

    Bodies are parsed in the scan task, so only the parsed columns are shuffled to find the best attempt.
    These are many times larger than the stored bodies, so they are sorted after the shuffle, in tasks of bounded size.
    The body text is empty for failed attempts.
    """

    def parse_bodies(attempts: DataFrame) -> DataFrame:
        return with_body_text(attempts).withColumns(parsed_cols).drop("body_text")

    attempts = with_source_spec(
        payloads.withColumn("body", when(is_successful_fetch(), col("body"))),
        specs,
        shapes,
    )
    if is_small(payloads):
        # Small inputs need a shuffle anyway to use all cores, so reuse it to select each request's best attempt.
        return parse_bodies(
            best_attempts(
                repartition_small_input(attempts, *REQUEST_KEYS, read_from=payloads)
            )
        )
    return best_attempts(
        repartition_large_input(
            parse_bodies(attempts),
            REQUEST_KEYS,
            best_attempts,
            payloads,
            weight=max(len(parsed_cols), 1),
        )
    )


def parse_current_pages(
    payloads: DataFrame,
    specs: DataFrame,
    shapes: Sequence[str] | None = None,
    **parsed_cols: Column
) -> DataFrame:
    """Return each request's latest successful payload, with its source spec and the `parsed_cols` from its `body_text`."""
    return parse_best_attempts(
        payloads.filter(is_successful_fetch()), specs, shapes, **parsed_cols
    )
