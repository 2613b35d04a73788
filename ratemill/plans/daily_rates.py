"""Gap-free daily rate tables, with weekends and holidays forward-filled from the last quoted rate."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    day,
    desc_nulls_last,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from ratemill.functions.dates import utc_timestamp_literal, truncate_to_month
from ratemill.jobs import job
from ratemill.operators.filling import forward_fill_days
from ratemill.operators.ordering import top_n_per_group, whole
from ratemill.operators.quotes import (
    series_window,
    get_effective_rate_pairs,
    get_effective_rates,
)
from ratemill.operators.skew import skew_aware_join, estimate_num_partitions
from ratemill.sources.landing import LandingZone
from ratemill.sources.store import PARTITION_COLUMNS, Store, StoredTable, Table
from ratemill.vocabulary import (
    RATE_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SOURCE_DAY_KEYS,
)
from ratemill.workspace import cached, stage, temporary_staging

DAILY_RATES = Table("daily_rates", order=("rate_date",))
FILLED_SERIES = Table("filled_series", order=("currency", "rate_date"))

# Columns of the effective quote in a `FILLED_SERIES` row. Order matters: the greatest struct takes precedence.
_QUOTE_COLUMNS = ("quote_date", "fetched_at", "quote_id", "rate")


@job
def fill_daily_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each source's USD and EUR rates for every calendar day in its history, flagging forward-filled values."""
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    pairs = get_effective_rate_pairs(landing.quotes, landing.specs)
    with_null_flags = pairs.withColumns(
        {f"lacks_{rate}": col(rate).isNull() for rate in RATE_COLUMNS}
    )
    is_gap_day = col("rate_date") > col("quote_date")
    fill_flags = (
        (col(rate).isNotNull() & (is_gap_day | col(f"lacks_{rate}"))).alias(
            f"{code.lower()}_filled"
        )
        for rate, code in RATE_COLUMNS.items()
    )
    filled = forward_fill_days(with_null_flags, ["source"], list(RATE_COLUMNS))
    stored = store[DAILY_RATES].overwrite(
        filled.select(
            *SOURCE_DAY_KEYS, *RATE_COLUMNS, *fill_flags, truncate_to_month("rate_date")
        )
    )
    return stored.drop("month_start")


def filled_series(rates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Build `FILLED_SERIES` rows from effective rates, merged with complete `existing` months of the same series."""
    quotes = rates.withColumn("quote_date", col("rate_date")).select(
        *SERIES_DAY_KEYS, *_QUOTE_COLUMNS
    )
    if existing is not None:
        # The first day of each month supplies its opening quote. Other forward-filled rows are redundant.
        seed_rows = existing.filter(
            (col("rate_date") == col("quote_date")) | (day("rate_date") == 1)
        )
        quotes = quotes.union(seed_rows.select(quotes.columns))
        quotes = quotes.repartition(estimate_num_partitions(quotes), *SERIES_KEYS)
    window = series_window()
    effective_quotes = quotes.select(
        *SERIES_DAY_KEYS,
        F.max(struct(*_QUOTE_COLUMNS)).over(window).alias("quote"),
        F.max("rate_date").over(whole(window)).alias("last_date"),
    )
    in_last_month = (last_day("rate_date") >= col("last_date")).alias("in_last_month")
    return forward_fill_days(effective_quotes, SERIES_KEYS).select(
        *SERIES_DAY_KEYS, "quote.*", in_last_month, truncate_to_month("rate_date")
    )


def read_affected_months(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Read the stored rows that the `incoming` effective rates can update or extend.

    For each series in `incoming`, this covers every month from its earliest incoming rate on, plus its last month.
    """
    start_months = stage(
        incoming.groupBy(*SERIES_KEYS).agg(
            trunc(F.min("rate_date"), "month").alias("start")
        )
    )

    def is_affected(start: Column) -> Column:
        return (col("rate_date") >= start) | col("in_last_month")

    # Filter on the overall earliest start as a literal so the scan can skip files from older months.
    candidates = table.read_near(start_months).filter(
        is_affected(lit(start_months.agg(F.min("start")).first()[0]))
    )
    return (
        skew_aware_join(candidates, start_months, SERIES_KEYS, ["rate_date"])
        .filter(is_affected(col("start")))
        .drop("start")
    )


def _upsert_days(table: StoredTable, updates: DataFrame) -> None:
    """Upsert daily rows. Days are never deleted, so no join is needed to find stale rows."""

    def deduplicate(combined: DataFrame) -> DataFrame:
        return top_n_per_group(
            combined,
            [*PARTITION_COLUMNS, *SERIES_DAY_KEYS],
            [desc_nulls_last("is_new")],
        ).drop("rank", "is_new")

    table.merge(updates.withColumn("is_new", lit(True)), reduce=deduplicate)


def upsert_filled_series(table: StoredTable, rates: DataFrame) -> None:
    """Upsert effective rates into `FILLED_SERIES`, recomputing the forward fill for the affected months."""
    if not table.exists():
        table.overwrite(filled_series(rates))
        return
    incoming = stage(rates)
    with cached(
        filled_series(incoming, read_affected_months(table, incoming))
    ) as updates:
        _upsert_days(table, updates)


@temporary_staging()
def refresh_filled_series(
    store: Store, quotes: DataFrame, specs: DataFrame
) -> DataFrame:
    """Merge new and corrected quotes into `FILLED_SERIES`, and return the days whose rate changed.

    Only series-months with changes are rewritten, so rerunning the same merge rewrites none of them.
    """
    table = store[FILLED_SERIES]
    incoming = stage(get_effective_rates(quotes, specs))
    existing = read_affected_months(table, incoming)
    tracked_values = struct("quote_id", "rate", "in_last_month")
    old_values = existing.select(*SERIES_DAY_KEYS, tracked_values.alias("old"))
    joined = stage(
        filled_series(incoming, existing).join(
            old_values, list(SERIES_DAY_KEYS), "left"
        )
    )

    old_rate = col("old.rate")
    new_rate = col("rate")
    change_type = when(old_rate.isNull(), "insert").when(old_rate != new_rate, "update")
    changes = joined.select(
        *SERIES_DAY_KEYS,
        change_type.alias("change"),
        old_rate.alias("old_rate"),
        new_rate.alias("new_rate"),
    )
    change_log = store.save("filled_series_changes", changes.dropna(subset="change"))

    _upsert_days(
        table, joined.filter(~tracked_values.eqNullSafe(col("old"))).drop("old")
    )
    return change_log


@job
def filled_rates_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    new_from: dt.datetime = dt.datetime(2025, 7, 2),
) -> DataFrame:
    """Write the filled series from quotes fetched before `new_from`, merge the later quotes, and return the changes.

    A corrected quote also updates the days forward-filled from it. Refetching the same rate reports no changes.
    """
    landing = LandingZone(spark, input_dir)
    store = Store.open(spark, output_dir)
    is_new = col("fetched_at") >= utc_timestamp_literal(new_from)
    store[FILLED_SERIES].overwrite(
        filled_series(
            get_effective_rates(landing.quotes.filter(~is_new), landing.specs)
        )
    )
    return refresh_filled_series(store, landing.quotes.filter(is_new), landing.specs)


@job
def rate_validity_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collapse consecutive equal rates in each series into validity intervals. `valid_to` is exclusive."""
    landing = LandingZone(spark, input_dir)
    window = series_window()
    daily_rates = get_effective_rates(landing.quotes, landing.specs).withColumns(
        {
            "earlier_rate": lag("rate").over(window),
            "day_no": row_number().over(window),
            "n_days": count("*").over(whole(window)),
        }
    )
    next_change_no = coalesce(lead("day_no").over(window), col("n_days") + 1)
    return daily_rates.filter(~col("rate").eqNullSafe(col("earlier_rate"))).select(
        *SERIES_KEYS,
        col("rate_date").alias("valid_from"),
        lead("rate_date").over(window).alias("valid_to"),
        "rate",
        (next_change_no - col("day_no")).alias("n_quoted_days"),
    )
