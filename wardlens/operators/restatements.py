"""Point-in-time reports showing how metrics change as requests are revised."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from wardlens.functions.numbers import sum_if
from wardlens.functions.times import days_between
from wardlens.operators.calendar import fill_gaps
from wardlens.workspace import materialize


def report_by_day(
    versions: DataFrame, order_by: Sequence[str], report_filter: Column, days: DataFrame
) -> DataFrame:
    """Return end-of-day complaint totals, additions and removals per borough over the date range of ``days``.

    Each version is visible from its ``day`` onward. A request's state is its latest visible version by ``order_by``,
    and it is counted while that version satisfies ``report_filter``. Only state changes are aggregated, so requests are
    not replicated for each day, and at most one version per request and day enters the window.
    """
    state = when(
        report_filter,
        struct(
            "borough",
            days_between("created_date", "closed_date").alias("days_to_close"),
        ),
    )
    daily_latest = versions.groupBy("unique_key", "day").agg(
        F.max(struct(*order_by, state.alias("standing"))).alias("best")
    )
    request_window = Window.partitionBy("unique_key").orderBy("day")
    history = daily_latest.withColumn(
        "now", F.max("best").over(request_window)["standing"]
    )
    history = history.withColumn("was", lag("now").over(request_window))

    current = F.col("now")
    previous = F.col("was")
    sign = F.col("sign")
    group_changed = (
        current.isNull()
        | previous.isNull()
        | ~current["borough"].eqNullSafe(previous["borough"])
    )
    signed_states = [
        struct(col.alias("standing"), lit(value).alias("sign"))
        for col, value in ((current, 1), (previous, -1))
    ]
    deltas = history.filter(~current.eqNullSafe(previous)).select(
        "day", group_changed.alias("moves"), inline(array(*signed_states))
    )
    is_closed = F.col("standing.days_to_close").isNotNull()
    daily_deltas = (
        deltas.filter(F.col("standing").isNotNull())
        .groupBy("standing.borough", "day")
        .agg(
            count_if(F.col("moves") & (sign > 0)).alias("added"),
            count_if(F.col("moves") & (sign < 0)).alias("removed"),
            sum_if(is_closed, sign).alias("closures"),
            sum_if(is_closed, sign * F.col("standing.days_to_close")).alias(
                "days_to_close"
            ),
        )
    )

    borough_window = Window.partitionBy("borough").orderBy("day")
    has_previous_day = row_number().over(borough_window) > 1
    return fill_gaps(materialize(daily_deltas), "borough", "day", days).select(
        "day",
        "borough",
        F.sum(F.col("added") - F.col("removed"))
        .over(borough_window)
        .alias("total_complaints"),
        *[
            when(has_previous_day, F.col(name)).alias(name)
            for name in ("added", "removed")
        ],
        try_divide(
            F.sum("days_to_close").over(borough_window),
            F.sum("closures").over(borough_window),
        ).alias("avg_days_to_close"),
    )
