"""Listing and filtering by calendar month, and gap filling for sparse count series."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence

from wardlens.functions.times import month_label, month_index, timestamp_ntz_literal
from wardlens.operators.ranking import global_aggregate


class Month(NamedTuple):
    """A calendar month in a table, with its ``month_index``, label (e.g. ``2024-07``) and row count."""

    number: int
    label: str
    rows: int


def list_months(df: DataFrame, column: str) -> list[Month]:
    """Return the calendar months present in a timestamp column, in ascending order."""
    counts = (
        df.dropna(subset=column).groupBy(month_index(column).alias("number")).count()
    )
    return sorted(
        Month(*row)
        for row in counts.select("number", month_label("number"), "count").collect()
    )


def filter_months(df: DataFrame, column: str, months: Sequence[Month]) -> DataFrame:
    """Filter to rows in the given months, adding a range predicate that can be pushed down to the Parquet scan."""
    indices = [month.number for month in months]
    filtered = df.filter(month_index(column).isin(indices))
    start_index = min(indices, default=0)
    end_index = max(indices, default=0) + 1
    if datetime.min.year <= start_index // 12 and end_index // 12 <= datetime.max.year:
        start, end = (
            timestamp_ntz_literal(datetime(i // 12, i % 12 + 1, 1))
            for i in (start_index, end_index)
        )
        filtered = filtered.filter((col(column) >= start) & (col(column) < end))
    return filtered


def fill_gaps(
    counts: DataFrame, group_col: str, step_col: str, span_of: DataFrame | None = None
) -> DataFrame:
    """Return one row per group and ``step_col`` value (a date or an integer), filling missing steps with zeros.

    Steps range from the minimum to the maximum in ``span_of``, which defaults to ``counts``. Rows outside that range
    are dropped. All other columns are treated as counts. ``counts`` is scanned more than once.
    """
    bounds = global_aggregate(
        counts if span_of is None else span_of, array(F.min(step_col), F.max(step_col))
    )
    min_step, max_step = bounds[0], bounds[1]
    count_cols = [name for name in counts.columns if name not in (group_col, step_col)]
    spine = (
        counts.select(group_col)
        .distinct()
        .withColumn(step_col, explode(sequence(min_step, max_step)))
    )
    return (
        counts.filter(col(step_col).between(min_step, max_step))
        .unionByName(spine.withColumns(dict.fromkeys(count_cols, lit(0))))
        .groupBy(group_col, step_col)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
