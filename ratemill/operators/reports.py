"""Build monthly reports from entries: daily rows with both currencies, followed by a summary line."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    greatest,
    inline,
    last_day,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from ratemill.functions.dates import date_text
from ratemill.functions.expressions import value_for_currency
from ratemill.operators.entries import MISSING_RATE, UNANSWERED, in_payload_month
from ratemill.operators.filling import (
    placeholder_to_nan,
    forward_fill_days,
    nullify_placeholders,
)
from ratemill.operators.ordering import (
    WindowSum,
    with_window_columns,
    row_number,
    whole,
)
from ratemill.operators.skew import repartition_by_keys
from ratemill.vocabulary import (
    CSV_SHAPES,
    LONG_CSV,
    PAYLOAD_SHAPES,
    RATE_COLUMNS,
    SOURCE_MONTH_KEYS,
    SUMMARY_LABEL,
    USD,
    WIDE_CSV,
)

REPORT_COLUMNS = (
    "source",
    "month_start",
    "line_no",
    "date_text",
    "usd_rate",
    "eur_rate",
)

_DAY_COLUMNS = (
    "source",
    "shape",
    "month_start",
    "rate_date",
    "repeat_no",
    "usd_rate",
    "eur_rate",
)


def build_daily_rows(
    entries: DataFrame, crowded: Column | None, shapes: Sequence[str] | None = None
) -> DataFrame:
    """Build the daily rows of all reports: `rate_date`, `repeat_no` (1-based), `usd_rate` and `eur_rate`.

    CSV downloads contain only business days and are forward-filled; all other shapes are left unfilled.
    `crowded` is the result of `build_skew_condition` for the entries' source-months.
    """
    shapes = set(shapes or PAYLOAD_SHAPES)
    if crowded is None:
        entries = repartition_by_keys(entries, *SOURCE_MONTH_KEYS)
    daily_dfs = []
    if shapes.difference(CSV_SHAPES):
        daily_dfs.append(_align_currencies_by_date(entries, crowded))
    if shapes.intersection(CSV_SHAPES):
        is_long_csv_boundary = (col("shape") == LONG_CSV) & col("is_pool_end")
        daily_dfs.append(
            build_filled_csv_days(entries)
            .filter(~is_long_csv_boundary)
            .withColumn("repeat_no", lit(1).cast("long"))
        )
    return reduce(DataFrame.union, (df.select(*_DAY_COLUMNS) for df in daily_dfs))


def _align_currencies_by_date(entries: DataFrame, crowded: Column | None) -> DataFrame:
    """Align currencies by date, pairing each day's k-th USD entry with its k-th EUR entry."""
    keys = [*SOURCE_MONTH_KEYS, "rate_date", "currency"]
    order_by = ["page_no", "payload_id", "entry_no"]
    non_csv_entries = entries.filter(
        ~col("shape").isin(*CSV_SHAPES) & in_payload_month()
    )
    non_csv_entries = non_csv_entries.select(*keys, *order_by, "shape", "rate")
    numbered = with_window_columns(
        non_csv_entries, keys, order_by, crowded, repeat_no=row_number()
    )
    rate_aggs = (
        F.max(value_for_currency(code)).alias(name)
        for name, code in RATE_COLUMNS.items()
    )
    return numbered.groupBy(*SOURCE_MONTH_KEYS, "shape", "rate_date", "repeat_no").agg(
        *rate_aggs
    )


def build_filled_csv_days(entries: DataFrame) -> DataFrame:
    """Combine the CSV entries of each source-month, forward-fill gaps and keep the days within that month.

    Downloads are padded with days from adjacent months, which supply the month's opening rate. Long CSVs
    average duplicate quotes and forward-fill numeric rates. Wide CSVs also forward-fill placeholders, and produce
    no rows if any date is duplicated. `is_pool_end` marks the first and last date of the combined entries.
    """
    is_wide_csv = col("shape") == WIDE_CSV
    is_long_csv_with_rate = (col("shape") == LONG_CSV) & col("rate").isNotNull()
    value = placeholder_to_nan(col("rate"), ~col("problem").eqNullSafe(MISSING_RATE))
    rate_aggs = (
        avg(value_for_currency(code, value)).alias(name)
        for name, code in RATE_COLUMNS.items()
    )
    daily_rates = (
        entries.filter(
            (is_wide_csv | is_long_csv_with_rate) & col("rate_date").isNotNull()
        )
        .groupBy(*SOURCE_MONTH_KEYS, "shape", "rate_date")
        .agg(*rate_aggs, (count(_wide_record_date()) > 1).alias("is_repeated"))
    )
    source_month_window = whole(
        Window.partitionBy(*SOURCE_MONTH_KEYS).orderBy("rate_date")
    )
    rates_with_bounds = daily_rates.withColumns(
        {
            "is_rejected": F.max("is_repeated").over(source_month_window),
            "first_date": F.min("rate_date").over(source_month_window),
            "last_date": F.max("rate_date").over(source_month_window),
        }
    )
    month_bounds = (col("month_start"), last_day("month_start"))
    filled = forward_fill_days(
        rates_with_bounds.filter(~col("is_rejected")),
        SOURCE_MONTH_KEYS,
        list(RATE_COLUMNS),
        within=month_bounds,
    )
    is_boundary_date = (
        col("rate_date").isin(col("first_date"), col("last_date")).alias("is_pool_end")
    )
    daily_rows = filled.select(
        *SOURCE_MONTH_KEYS, "shape", "rate_date", *RATE_COLUMNS, is_boundary_date
    )
    return nullify_placeholders(daily_rows, *RATE_COLUMNS)


def report_lines(daily_rows: DataFrame, crowded: Column | None) -> DataFrame:
    """Number the daily rows of each source-month and append a summary line with their mean rates.

    Returns `REPORT_COLUMNS`, `rate_date` (null in the summary line) and any extra columns of `daily_rows`,
    which must be constant within a source-month. The last daily row emits the summary, so the input is
    computed only once.
    """
    totals = {"n_days": WindowSum(lit(1), whole)}
    for rate in RATE_COLUMNS:
        totals[f"sum_{rate}"] = WindowSum(col(rate), whole)
        totals[f"n_{rate}"] = WindowSum(col(rate).isNotNull().cast("int"), whole)
    numbered = with_window_columns(
        daily_rows,
        SOURCE_MONTH_KEYS,
        ["rate_date", "repeat_no"],
        crowded,
        day_no=row_number(),
        **totals,
    )

    line_no = col("day_no").cast("int")
    daily_line = struct(
        line_no.alias("line_no"),
        date_text("rate_date").alias("date_text"),
        *RATE_COLUMNS,
        "rate_date",
    )
    summary_line = struct(
        (line_no + 1).alias("line_no"),
        lit(SUMMARY_LABEL).alias("date_text"),
        *(try_divide(f"sum_{rate}", f"n_{rate}").alias(rate) for rate in RATE_COLUMNS),
        lit(None).cast("date").alias("rate_date"),
    )
    lines = when(
        col("day_no") == col("n_days"), array(daily_line, summary_line)
    ).otherwise(array(daily_line))
    return numbered.select(
        *daily_rows.drop("rate_date", "repeat_no", *RATE_COLUMNS).columns, inline(lines)
    )


def get_summary_lines(report: DataFrame) -> DataFrame:
    """Extract `n_days`, `avg_usd` and `avg_eur` from each source-month's summary line."""
    return report.filter(col("rate_date").isNull()).select(
        *SOURCE_MONTH_KEYS,
        (col("line_no") - 1).cast("long").alias("n_days"),
        col("usd_rate").alias("avg_usd"),
        col("eur_rate").alias("avg_eur"),
    )


def compute_monthly_summaries(
    daily_rows: DataFrame, *constant_columns: str
) -> DataFrame:
    """Aggregate each source-month to its daily row count and the count and mean of each currency's rates."""
    return daily_rows.groupBy(*SOURCE_MONTH_KEYS, *constant_columns).agg(
        count("*").alias("n_days"),
        count("usd_rate").alias("n_usd"),
        count("eur_rate").alias("n_eur"),
        avg("usd_rate").alias("avg_usd"),
        avg("eur_rate").alias("avg_eur"),
    )


def compute_source_outcomes(entries: DataFrame) -> DataFrame:
    """Classify each source-month's outcome, so that one source's failure is recorded without blocking the others.

    `outcome` is the first match of: `unknown_source`, `failed` (no request was answered), `rejected`
    (duplicate date in a wide CSV), `unreadable` (no parseable entry), `no_report` (no daily rows in the month),
    `mostly_unusable` (most entries are quarantined or outside the month), `partial` (a request was unanswered), `ok`.
    Requests that were never sent are not detected here; the `missing_requests` job finds those.
    """
    problem, shape = col("problem"), col("shape")
    count_conditions = {
        "n_readable": problem.isNull(),
        "n_outside_month": problem.isNull() & ~in_payload_month(),
        "n_quarantined": problem != UNANSWERED,
        "n_unanswered": problem == UNANSWERED,
    }
    contributes_date = when(shape == LONG_CSV, problem.isNull()).otherwise(
        (shape == WIDE_CSV) | in_payload_month()
    )
    by_record_date = entries.groupBy(
        *SOURCE_MONTH_KEYS, "shape", _wide_record_date().alias("record_date")
    ).agg(
        (count(_wide_record_date()) > 1).alias("is_repeated"),
        F.min(when(contributes_date, col("rate_date"))).alias("first_date"),
        F.max(when(contributes_date, col("rate_date"))).alias("last_date"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    days_to_trim = (shape == LONG_CSV).cast("int")
    monthly_stats = by_record_date.groupBy(*SOURCE_MONTH_KEYS, "shape").agg(
        F.max("is_repeated").alias("is_rejected"),
        date_add(F.min("first_date"), days_to_trim).alias("first_date"),
        date_sub(F.max("last_date"), days_to_trim).alias("last_date"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
    has_no_days_in_month = greatest("first_date", "month_start") > least(
        "last_date", last_day("month_start")
    )
    n_usable = col("n_readable") - col("n_outside_month")
    outcome = (
        when(shape.isNull(), "unknown_source")
        .when(col("n_readable") + col("n_quarantined") == 0, "failed")
        .when(col("is_rejected"), "rejected")
        .when(col("n_readable") == 0, "unreadable")
        .when(col("first_date").isNull() | has_no_days_in_month, "no_report")
        .when(
            col("n_quarantined") + col("n_outside_month") > n_usable, "mostly_unusable"
        )
        .when(col("n_unanswered") > 0, "partial")
        .otherwise("ok")
    )
    return monthly_stats.select(
        *SOURCE_MONTH_KEYS, "shape", outcome.alias("outcome"), *count_conditions
    )


def _wide_record_date() -> Column:
    """Return a wide CSV record's date on its USD entry only, so that each record is counted once."""
    return when(col("shape") == WIDE_CSV, value_for_currency(USD, "rate_date"))
