"""Arithmetic on timezone-naive timestamps.

Spark's ``timestamp_diff``, ``date_format`` and ``date_trunc`` convert ``timestamp_ntz`` values via the session time
zone, which shifts timestamps that fall in a daylight saving gap. These functions do not depend on that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    datediff,
    expr,
    floor,
    greatest,
    length,
    lit,
    lpad,
    make_date,
)

from wardlens.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def year_start(year: int) -> Column:
    """Return midnight on 1 January of ``year``."""
    return timestamp_ntz_literal(datetime(year, 1, 1))


def in_years(timestamp: ColumnOrName, first_year: int, last_year: int) -> Column:
    """Return whether a timestamp is in the inclusive year range. Uses a range predicate to allow Parquet pushdown."""
    return (as_column(timestamp) >= year_start(first_year)) & (
        as_column(timestamp) < year_start(last_year + 1)
    )


def hours(count: int) -> Column:
    """Create an interval literal of ``count`` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return datediff(end, start)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end`` as a long."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def time_bucket(timestamp: ColumnOrName, bucket_hours: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket. Consecutive buckets differ by one."""
    micros = micros_between(year_start(1), timestamp)
    return call_function("div", micros, lit(bucket_hours * MICROS_PER_HOUR))


def month_index(timestamp: ColumnOrName) -> Column:
    """Return the months since year 0, a cheap grouping key in which consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_label(index: ColumnOrName) -> Column:
    """Format a ``month_index`` as a string such as ``2024-07``."""
    index = as_column(index)
    return concat(
        year_label(floor(index / 12)),
        lit("-"),
        lpad((index % 12 + 1).cast("string"), 2, "0"),
    )


def year_label(year: ColumnOrName) -> Column:
    """Format a year as a string, zero-padded to at least four digits."""
    year_str = as_column(year).cast("string")
    return lpad(year_str, greatest(length(year_str), lit(4)), "0")


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name of a month numbered 1 to 12."""
    return date_format(make_date(lit(2000), month, lit(15)), "MMMM")


def quarter_name(quarter: ColumnOrName) -> Column:
    """Format a quarter number as ``Q1`` to ``Q4``."""
    return concat(lit("Q"), as_column(quarter).cast("string"))
