"""Streaming views that are updated incrementally from the quote archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    inline,
    size,
    sort_array,
    struct,
    trunc,
)

from ratemill.functions.numbers import array_mean
from ratemill.jobs import job
from ratemill.operators.ordering import top_n_per_group
from ratemill.operators.quotes import latest_per_day, get_effective_rates
from ratemill.plans.daily_rates import FILLED_SERIES, upsert_filled_series
from ratemill.sources.store import Store, Table
from ratemill.streaming.views import LiveView
from ratemill.vocabulary import SERIES_KEYS, SERIES_DAY_KEYS
from ratemill.workspace import stage

RATE_BOARD = Table("rate_board", order=("currency",), monthly=False)

# This many quoted days always cover both a series' latest month and its previous quoted day.
RECENT_DAYS = 31


class RateBoard(LiveView):
    """The latest rate and month-to-date average of each series.

    Each row stores the series' most recent effective rates in `recent`. These are enough to apply any
    correction, so the state stays bounded as the history grows.
    """

    landed_table = "quote_archive"

    def absorb(self, batch_df: DataFrame, store: Store) -> None:
        def rebuild_board(combined_df: DataFrame) -> DataFrame:
            return _build_rate_board(
                latest_per_day(
                    combined_df.repartition(*SERIES_KEYS).select(
                        *SERIES_KEYS, inline("recent")
                    )
                )
            )

        store[RATE_BOARD].merge(
            stage(_build_rate_board(get_effective_rates(batch_df, self.landing.specs))),
            rebuild_board,
        )

    def read(self) -> DataFrame:
        return self.store[RATE_BOARD].read().drop("recent")


def _build_rate_board(rates_df: DataFrame) -> DataFrame:
    daily_quote = struct("rate_date", "fetched_at", "quote_id", "rate")
    grouped_by_series = top_n_per_group(
        rates_df, SERIES_KEYS, [desc("rate_date")], RECENT_DAYS
    ).groupBy(*SERIES_KEYS)
    latest_quote = col("recent")[0]
    month_quotes = F.filter(
        "recent",
        lambda quote: quote["rate_date"] >= trunc(latest_quote["rate_date"], "month"),
    )
    return grouped_by_series.agg(
        sort_array(collect_list(daily_quote), asc=False).alias("recent")
    ).select(
        *SERIES_KEYS,
        *(latest_quote[name].alias(name) for name in ("rate_date", "rate", "quote_id")),
        get("recent", 1)["rate"].alias("previous_rate"),
        array_mean(month_quotes["rate"]).alias("month_avg"),
        size(month_quotes).alias("n_days"),
        "recent",
    )


class FilledRates(LiveView):
    """A forward-filled rate for every calendar day of each series, with its original quote date."""

    landed_table = "quote_archive"

    def absorb(self, batch_df: DataFrame, store: Store) -> None:
        upsert_filled_series(
            store[FILLED_SERIES], get_effective_rates(batch_df, self.landing.specs)
        )

    def read(self) -> DataFrame:
        return (
            self.store[FILLED_SERIES]
            .read()
            .select(*SERIES_DAY_KEYS, "rate", "quote_date")
        )


@job
def stream_rate_board(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each series' latest rate and month-to-date average, applying corrections as they arrive."""
    return RateBoard(spark, input_dir, output_dir).catch_up()


@job
def stream_filled_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain gap-free daily rates from a quote stream, recomputing forward-filled days when late quotes arrive."""
    return FilledRates(spark, input_dir, output_dir).catch_up()
