"""Look up the effective rate for a date, using either current or point-in-time data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from ratemill.functions.dates import truncate_to_month
from ratemill.operators.ordering import LastNonNull, with_window_columns
from ratemill.operators.quotes import filter_series_quotes, with_parsed_rate
from ratemill.operators.skew import (
    build_skew_condition,
    repartition_large_input,
    skew_aware_join,
)
from ratemill.vocabulary import SERIES_KEYS, SERIES_DAY_KEYS
from ratemill.workspace import stage


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order_cols: tuple[str, str],
    right_order_cols: tuple[str, str],
    skew_condition: Column | None,
) -> DataFrame:
    """Add a `match` struct to each `left` row: the latest `right` row for its key at or before its time, or null.

    `left_order_cols` and `right_order_cols` name each side's time and ID columns. Both sides are unioned and sorted
    per key, and the right rows are forward-filled, so no left row is compared with more than one right row.
    """

    def to_events(
        df: DataFrame, struct_name: str, time_col: str, id_col: str, is_left: bool
    ) -> DataFrame:
        return df.select(
            *keys,
            col(time_col).alias("_time"),
            lit(is_left).alias("_is_question"),
            col(id_col).alias("_id"),
            struct(*df.drop(*keys).columns).alias(struct_name),
        )

    events = to_events(left, "_question", *left_order_cols, True).unionByName(
        to_events(right, "_fact", *right_order_cols, False), allowMissingColumns=True
    )
    filled = with_window_columns(
        events,
        keys,
        ["_time", "_is_question", "_id"],
        skew_condition,
        match=LastNonNull(col("_fact")),
    )
    return filled.filter("_is_question").select(*keys, "_question.*", "match")


def with_effective_rate(lookups: DataFrame, rates: DataFrame) -> DataFrame:
    """Add a `match` struct with the latest of the current `rates` on or before each lookup's `value_date`."""
    # A series has at most one rate per calendar day, so only its lookups can cause skew.
    skew_condition = build_skew_condition(lookups, SERIES_KEYS)
    daily_rates = rates.select(*SERIES_DAY_KEYS, "quote_id", "rate")
    return as_of_join(
        lookups,
        daily_rates,
        SERIES_KEYS,
        ("value_date", "lookup_id"),
        ("rate_date", "quote_id"),
        skew_condition,
    )


def with_point_in_time_quote(
    lookups: DataFrame, quotes: DataFrame, specs: DataFrame
) -> DataFrame:
    """Add each lookup's effective quote as `rate_date` and `match`, using only quotes fetched by `asked_at`.

    The first pass finds the latest day that had a valid quote at that time. The second rereads only those
    days to find each one's latest quote at that time.
    """
    indexed = skew_aware_join(
        lookups,
        _get_first_fetch_times(quotes, specs),
        SERIES_KEYS,
        ["lookup_id"],
        "left",
    )
    dated_lookups = stage(
        indexed.select(
            *lookups.columns, _latest_available_date(col("months")).alias("rate_date")
        )
    )

    lookup_days = dated_lookups.select(*SERIES_DAY_KEYS)
    parsed_quotes = with_parsed_rate(
        skew_aware_join(
            quotes, lookup_days.distinct(), SERIES_DAY_KEYS, ["quote_id"], "left_semi"
        ),
        specs,
    )
    candidates = stage(
        parsed_quotes.select(
            *SERIES_DAY_KEYS, "fetched_at", "quote_id", "rate"
        ).distinct()
    ).dropna()
    skew_condition = build_skew_condition(
        lookup_days.union(candidates.select(*SERIES_DAY_KEYS)), SERIES_DAY_KEYS
    )
    return as_of_join(
        dated_lookups,
        candidates,
        SERIES_DAY_KEYS,
        ("asked_at", "lookup_id"),
        ("fetched_at", "quote_id"),
        skew_condition,
    )


def _get_first_fetch_times(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each series' `months` and their `days`, latest first, with the first valid quote's fetch time as `since`."""

    def collect_descending(*fields: str) -> Column:
        return sort_array(collect_list(struct(*fields)), asc=False)

    def get_earliest_per_day(fetches: DataFrame) -> DataFrame:
        return fetches.groupBy(*SERIES_DAY_KEYS).agg(F.min("since").alias("since"))

    available_since = when(col("rate").isNotNull(), col("fetched_at")).alias("since")
    fetches = with_parsed_rate(filter_series_quotes(quotes), specs).select(
        *SERIES_DAY_KEYS, available_since
    )
    days = get_earliest_per_day(
        repartition_large_input(
            fetches, ["source"], get_earliest_per_day, read_from=quotes
        )
    ).dropna()
    months = days.groupBy(*SERIES_KEYS, truncate_to_month("rate_date")).agg(
        collect_descending("rate_date", "since").alias("days"),
        F.min("since").alias("since"),
    )
    return months.groupBy(*SERIES_KEYS).agg(
        collect_descending("month_start", "since", "days").alias("months")
    )


def _latest_available_date(months: Column) -> Column:
    def is_eligible(period: Column, start_field: str) -> Column:
        return (period[start_field] <= col("value_date")) & (
            period["since"] <= col("asked_at")
        )

    # Only the month of `value_date` can be eligible without containing an eligible day, so two months are enough.
    latest_months = F.slice(
        F.filter(months, lambda month: is_eligible(month, "month_start")), 1, 2
    )
    return get(
        F.filter(
            flatten(latest_months["days"]), lambda day: is_eligible(day, "rate_date")
        ),
        0,
    )["rate_date"]
