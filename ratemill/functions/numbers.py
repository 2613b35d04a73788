"""Parse, aggregate and format rates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    format_string,
    get,
    greatest,
    least,
    lit,
    replace,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from ratemill.functions.expressions import built_once, column, let
from ratemill.functions.text import trim_whitespace

# Stricter than a cast, which would also accept strings such as "1.5d", "nan" and "inf".
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
# Fast path: nearly all rates match this pattern and need neither trimming nor an overflow check.
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,20}+\.[0-9]*+\z"


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column | str) -> Column:
    return when(is_finite(number), column(number))


@built_once
def to_number(text: Column | str, style: Column | str = "decimal_style") -> Column:
    """Parse `text` as a finite number in the given decimal style, or return null.

    A comma is the decimal separator in style `comma`, the thousands separator in style `thousands`,
    and invalid in any other style. A null style, e.g. for an unknown source, always yields null.
    """
    style = column(style)
    comma_replacement = (
        when(style == "comma", ".")
        .when(style == "thousands", "")
        .when(style.isNotNull(), ",")
    )

    def parse_if_matches(pattern: str, raw_text: Column | str) -> Column:
        normalized = replace(raw_text, lit(","), comma_replacement)
        return when(normalized.rlike(pattern), normalized.cast("double"))

    return coalesce(
        parse_if_matches(_PLAIN_DECIMAL_PATTERN, text),
        finite_or_null(parse_if_matches(_NUMBER_PATTERN, trim_whitespace(text))),
    )


def array_median(values: Column | str) -> Column:
    """Return the exact median of an array without nulls, or null if it is empty."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1)) / 2
            + get(sorted_values, shiftright(size, 1)) / 2
        )

    return let(sort_array(values), compute_median)


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three numbers. If some are null, return one of the non-null values."""
    return greatest(least(a, b), least(greatest(a, b), c))


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array without nulls, or null if it is empty."""
    return try_divide(array_sum(values), F.size(values))


def format_four_decimals(rate: Column | str) -> Column:
    """Format a rate with a decimal point and exactly four decimal places, rounding half away from zero.

    Rounding to eight places first removes the floating-point noise in a mean, which depends on
    summation order, so reruns produce the same output.
    """
    decimal_text = F.round(column(rate).try_cast("decimal(38,8)"), 4).cast("string")
    overflow_text = when(column(rate).isNotNull(), format_string("%.4f", rate))
    return coalesce(decimal_text, overflow_text)
