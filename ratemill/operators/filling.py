"""Fill gaps in daily series and forward-fill their rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    isnan,
    last,
    lead,
    least,
    lit,
    when,
)

from ratemill.functions.dates import date_range
from ratemill.operators.ordering import up_to


def forward_fill_days(
    df: DataFrame,
    keys: Sequence[str],
    fill_cols: Sequence[str] = (),
    within: tuple[Column, Column] | None = None,
    only_if: Column | None = None,
) -> DataFrame:
    """Forward-fill each group to one row per day between its first and last `rate_date`.

    Each row is repeated up to the day before the next row, which avoids a calendar join. If two rows share
    a day, only the second is kept. The original date is preserved as `quote_date`. Nulls in `fill_cols` take
    the last non-null value. Only days `within` the bounds are generated, and groups where `only_if` is false
    are not filled. `df` must already be aggregated by day, so that group size is bounded by the number of days.
    """
    window = Window.partitionBy(*keys).orderBy("rate_date")
    fill_exprs = {
        name: last(name, ignorenulls=True).over(up_to(window)) for name in fill_cols
    }
    valid_until = date_sub(lead("rate_date").over(window), 1)
    if only_if is not None:
        fill_exprs = {
            name: when(only_if, value).otherwise(col(name))
            for name, value in fill_exprs.items()
        }
        valid_until = when(only_if, valid_until)
    intervals = df.withColumns({**fill_exprs, "_until": valid_until}).withColumnRenamed(
        "rate_date", "quote_date"
    )

    start_date = col("quote_date")
    end_date = coalesce("_until", "quote_date")
    if within:
        start_date = greatest(start_date, within[0])
        end_date = least(end_date, within[1])
    return intervals.withColumn(
        "rate_date", explode(date_range(start_date, end_date))
    ).drop("_until")


def placeholder_to_nan(rate: Column, has_text: Column) -> Column:
    """Encode placeholders such as `-` as NaN, so they mask earlier rates in sources that forward-fill raw text.

    NaN is forward-filled like any other value. `nullify_placeholders` converts it back to null.
    """
    return when(has_text, coalesce(rate, lit(float("nan"))))


def nullify_placeholders(df: DataFrame, *rate_cols: str) -> DataFrame:
    """Convert the NaN values from `placeholder_to_nan` back to nulls."""
    return df.withColumns({name: when(~isnan(name), col(name)) for name in rate_cols})
