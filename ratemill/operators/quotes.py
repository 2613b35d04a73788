"""Derive *effective rates* from archived quotes: the latest usable rate for each series and day.

A frequently polled series can account for a large share of the archive. These operators first deduplicate
it to one row per day, before the shuffle if its source is skewed, so downstream windows process at
most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, struct, try_divide, when

from ratemill.functions.expressions import value_for_currency
from ratemill.functions.numbers import to_number
from ratemill.functions.text import is_blank
from ratemill.operators.skew import (
    repartition_large_input,
    skew_aware_join,
    repartition_small_input,
)
from ratemill.vocabulary import (
    RATE_COLUMNS,
    REPORT_CURRENCIES,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SOURCE_DAY_KEYS,
)

USABLE = "usable"


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEYS).orderBy("rate_date")


def with_parsed_rate(
    quotes: DataFrame,
    specs: DataFrame,
    spec_columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Add `decimal_style` and the parsed `rate` (null if unparseable). Use `how="left"` to keep unknown sources."""
    joined = skew_aware_join(
        quotes,
        specs.select("source", "decimal_style", *spec_columns),
        ["source"],
        ["quote_id"],
        how,
    )
    return joined.withColumn("rate", to_number("rate_text"))


def with_verdict(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the parsed `rate` and a validation `verdict`, either `usable` or the rejection reason."""
    verdict = (
        when(col("decimal_style").isNull(), "unknown_source")
        .when(col("rate_date").isNull(), "no_date")
        .when(col("currency").isNull(), "no_currency")
        .when(col("rate").isNotNull(), USABLE)
        .when(is_blank("rate_text"), "missing_rate")
        .otherwise("bad_number")
    )
    return (
        with_parsed_rate(quotes, specs, how="left")
        .withColumn("verdict", verdict)
        .drop("decimal_style")
    )


def filter_series_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a date and a currency, repartitioning small inputs for daily aggregation."""
    return repartition_small_input(
        quotes.filter(col("rate_date").isNotNull() & col("currency").isNotNull()),
        *SOURCE_DAY_KEYS
    )


def filter_report_currencies(quotes: DataFrame) -> DataFrame:
    """Keep USD and EUR quotes with a date, repartitioning small inputs for daily aggregation."""
    return filter_series_quotes(quotes.filter(col("currency").isin(*REPORT_CURRENCIES)))


def latest_quote_agg(rate: Column, *others: str) -> Column:
    """Aggregate to the latest fetched quote with a rate, as a struct of `fetched_at`, `quote_id`, `rate` and `others`.

    Null rates are skipped here because a filter would be pushed down and parse every string a second time.
    """
    return F.max(
        when(
            rate.isNotNull(),
            struct("fetched_at", "quote_id", rate.alias("rate"), *others),
        )
    )


def latest_per_day(
    rated: DataFrame, *others: str, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to the latest quote with a non-null `rate` per series and day. Safe to reapply to merged results.

    `within` lists columns that are determined by the series and day, and by which the rows are already partitioned.
    """
    daily_quotes = rated.groupBy(*within, *SERIES_DAY_KEYS).agg(
        latest_quote_agg(col("rate"), *others).alias("quote")
    )
    return daily_quotes.filter(col("quote").isNotNull()).select(
        *within, *SERIES_DAY_KEYS, "quote.*"
    )


def _prepare_candidate_quotes(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Parse and partition candidate quotes so that the daily aggregation and downstream windows share one shuffle."""
    parsed = with_parsed_rate(filter_series_quotes(quotes), specs).select(
        *SERIES_DAY_KEYS, "fetched_at", "quote_id", "rate"
    )
    return repartition_large_input(parsed, ["source"], latest_per_day, read_from=quotes)


def get_effective_rates(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the `rate`, `quote_id` and `fetched_at` of the latest usable quote per series and day."""
    return latest_per_day(_prepare_candidate_quotes(quotes, specs))


def get_positive_rates(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the positive effective rates, since ratios and logarithms are only meaningful for those."""
    return (
        get_effective_rates(quotes, specs)
        .filter(col("rate") > 0)
        .select(*SERIES_DAY_KEYS, "rate")
    )


def get_effective_rate_pairs(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Pivot effective rates into `usd_rate` and `eur_rate`, with one row per source and day that has either."""
    rate_aggs = (
        latest_quote_agg(value_for_currency(code))["rate"].alias(name)
        for name, code in RATE_COLUMNS.items()
    )
    report_quotes = quotes.filter(col("currency").isin(*REPORT_CURRENCIES))
    daily_rates = (
        _prepare_candidate_quotes(report_quotes, specs)
        .groupBy(*SOURCE_DAY_KEYS)
        .agg(*rate_aggs)
    )
    return daily_rates.filter(coalesce(*RATE_COLUMNS).isNotNull())


def compute_cross_rates(quotes: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the implied `cross_rate` (USD per EUR) for each source and day where both rates are positive."""
    positive_pairs = get_effective_rate_pairs(quotes, specs).filter(
        (col("usd_rate") > 0) & (col("eur_rate") > 0)
    )
    return positive_pairs.select(
        *SOURCE_DAY_KEYS, try_divide("eur_rate", "usd_rate").alias("cross_rate")
    )


def with_ratio_to_previous(rates: DataFrame) -> DataFrame:
    """Add `ratio`: each positive rate divided by the previous rate in its series, regardless of the date gap."""
    return rates.withColumn("ratio", col("rate") / lag("rate").over(series_window()))
