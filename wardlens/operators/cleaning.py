"""Filtering and cleaning of requests. Only ``newest_first`` triggers a shuffle."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lower,
    spark_partition_id,
    upper,
)

from wardlens.functions.columns import quoted
from wardlens.functions.text import contains_text, equals_any, normalise_names
from wardlens.functions.times import days_between, in_years, timestamp_ntz_literal
from wardlens.operators.quality import require_columns


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error that lists any missing ones."""
    return require_columns(df, fields).selectExpr(*map(quoted, fields))


def filter_between(
    df: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter to rows with a timestamp between ``start`` and ``end``, inclusive."""
    return df.filter(
        col(column).between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Filter to rows with a timestamp in the given calendar year."""
    return df.filter(in_years(column, year, year))


def filter_one_of(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Filter to rows where ``column`` equals one of ``values`` (case-insensitive)."""
    return df.filter(equals_any(column, values))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Filter to rows where ``column`` contains ``text`` (case-insensitive)."""
    return df.filter(contains_text(column, text))


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Filter to requests whose complaint type contains ``kind``."""
    return filter_contains(requests, "complaint_type", kind)


def lowercase_values(df: DataFrame, column: str) -> DataFrame:
    """Convert the values in ``column`` to lowercase."""
    return df.withColumn(column, lower(column))


def normalize_case(requests: DataFrame) -> DataFrame:
    """Uppercase the borough and lowercase the complaint type so that case variants group together."""
    normalizers = {"borough": upper, "complaint_type": lower}
    return requests.withColumns(
        {
            name: func(name)
            for name, func in normalizers.items()
            if name in requests.columns
        }
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize and deduplicate column names, e.g. ``:Created__At`` becomes ``created_at``."""
    names = normalise_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def add_closed_in_days(
    df: DataFrame, start_col: str = "created_date", end_col: str = "closed_date"
) -> DataFrame:
    """Add ``closed_in_days``, the calendar days from creation to closure. May be negative; null for open requests."""
    return df.withColumn("closed_in_days", days_between(start_col, end_col))


def newest_first(df: DataFrame, column: str = "created_date") -> DataFrame:
    """Sort by a timestamp column in descending order, nulls first.

    Ties are broken by input partition ID so that a heavily skewed timestamp can be split across partitions.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(desc_nulls_first(column), "_origin")
        .drop("_origin")
    )


def extract(
    requests: DataFrame,
    complaint_types: Iterable[str],
    start: datetime,
    end: datetime,
    fields: Sequence[str],
) -> DataFrame:
    """Select ``fields`` from requests of the given types created between ``start`` and ``end``, inclusive."""
    require_columns(requests, ["complaint_type", "created_date"])
    filtered = filter_one_of(
        filter_between(requests, "created_date", start, end),
        "complaint_type",
        complaint_types,
    )
    return select_fields(filtered, fields)


def is_in_study_scope(kind: str, year: int) -> Column:
    """Return the clean table's filter predicate: created in ``year``, with a complaint type containing ``kind``."""
    return in_years("created_date", year, year) & contains_text("complaint_type", kind)


def clean_requests(raw: DataFrame, kind: str, year: int) -> DataFrame:
    """Build the clean table of requests matching ``kind`` and ``year``.

    Normalizes column names, lowercases the complaint type and adds ``closed_in_days``. Rows are not deduplicated.
    """
    normalized = require_columns(
        normalize_columns(raw), ["complaint_type", "created_date", "closed_date"]
    )
    return add_closed_in_days(
        lowercase_values(
            normalized.filter(is_in_study_scope(kind, year)), "complaint_type"
        )
    )
