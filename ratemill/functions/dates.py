"""Date parsing, formatting and arithmetic for rates, requests and reports."""

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    lit,
    regexp_replace,
    sequence,
    transform,
    trunc,
    when,
)

from ratemill.functions.expressions import built_once, column

# Date formats used on source pages and in request URLs.
DATE_FORMATS = ("dd.MM.yyyy", "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
REQUEST_FORMATS = (*DATE_FORMATS, "d/M/yyyy", "d,M,yyyy")

# Date and month formats used in reports.
REPORT_DATE_FORMAT = "dd.MM.yyyy"
MONTH_LABEL_FORMAT = "MMMM, yyyy"

_FIELD_PATTERNS = {
    "dd": "(?<day>[0-9]{1,2})",
    "MM": "(?<month>[0-9]{1,2})",
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
}


def parse_date_with_format(text: Column | str, date_format: str) -> Column:
    """Parse a date in `date_format`, one of `DATE_FORMATS`. Return null unless the entire trimmed text is valid."""
    date_pattern = "".join(
        _FIELD_PATTERNS.get(part, re.escape(part))
        for part in re.split(r"(\W)", date_format)
    )
    anchored_pattern = rf"(?U)\A\s*+{date_pattern}\s*+\z"
    iso_text = regexp_replace(text, anchored_pattern, "${year}-${month}-${day}")
    return when(column(text).rlike(anchored_pattern), iso_text.try_cast("date"))


@built_once
def to_date(text: Column | str, date_format: Column | str = "date_format") -> Column:
    """Parse a date using each row's format. Formats are never inferred: an unknown format yields null."""
    format_col = column(date_format)
    return coalesce(
        *(
            when(format_col == fmt, parse_date_with_format(text, fmt))
            for fmt in DATE_FORMATS
        )
    )


def format_request_date(
    day: Column | str, request_format: Column | str = "request_format"
) -> Column:
    """Format a date using each row's URL format, or return null if the format is unknown."""
    format_col = column(request_format)
    return coalesce(
        *(when(format_col == fmt, F.date_format(day, fmt)) for fmt in REQUEST_FORMATS)
    )


def date_text(day: Column | str) -> Column:
    """Format a date for reports, e.g. `01.12.2025`."""
    return F.date_format(day, REPORT_DATE_FORMAT)


def month_label(day: Column | str) -> Column:
    """A month as reports name it, such as `December, 2025`. For display only: it does not sort."""
    return F.date_format(day, MONTH_LABEL_FORMAT)


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of the month, aliased as `month_start`."""
    return trunc(day, "month").alias("month_start")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index. Consecutive months differ by one, even across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def previous_month(as_of: Column | str) -> Column:
    """Return the first day of the reporting month, which is the calendar month before `as_of`."""
    return add_months(trunc(column(as_of).cast("date"), "month"), -1)


def reporting_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Return the first and last day of the calendar month before `as_of`."""
    year, month_offset = divmod(as_of.year * 12 + as_of.month - 2, 12)
    month = month_offset + 1
    return dt.date(year, month, 1), dt.date(
        year, month, calendar.monthrange(year, month)[1]
    )


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return all dates from `start` to `end` inclusive, or null (no rows when exploded) if `end` is earlier."""
    start, end = column(start), column(end)
    return when(start <= end, sequence(start, end))


def month_starts(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from `start` to `end` inclusive. Both bounds must be month starts."""
    offsets = sequence(lit(0), month_index(end) - month_index(start))
    return transform(offsets, lambda offset: add_months(start, offset))


def utc_timestamp_literal(timestamp: dt.datetime) -> Column:
    """Return a UTC time as a `timestamp_ntz` literal, matching the landed tables in any session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
