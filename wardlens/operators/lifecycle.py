"""Request lifecycle metrics: time to close, survival curves, backlog and deadline outcomes.

Requests are pre-aggregated by group and whole day before any window is applied. Window partition size is therefore
bounded by the date range, so skew is not a problem even if one group holds a third of all requests.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    posexplode,
    product,
    when,
)

from wardlens.functions.numbers import sum_if
from wardlens.functions.times import (
    day_of,
    days_between,
    hours_between,
    timestamp_ntz_literal,
)
from wardlens.operators.calendar import fill_gaps
from wardlens.workspace import materialize


def filter_valid_closures(requests: DataFrame) -> DataFrame:
    """Keep requests where both timestamps are non-null and ``closed_date`` is not before ``created_date``."""
    return requests.filter(col("closed_date") >= col("created_date"))


def closing_time_percentiles(
    requests: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute the count, mean, exact nearest-rank percentiles and maximum of days to close for each group."""
    days_to_close = days_between("created_date", "closed_date").alias("days")
    window = Window.partitionBy(*group_cols)
    histogram = (
        filter_valid_closures(requests)
        .groupBy(*group_cols, days_to_close)
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(window.orderBy("days")),
                "total": F.sum("count").over(window),
            }
        )
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("closed_requests"),
        (F.sum(col("days") * col("count")) / F.sum("count")).alias("avg_days"),
        *[
            F.min(when(col("up_to") * 100 >= col("total") * pct, col("days"))).alias(
                f"p{pct}_days"
            )
            for pct in percentiles
        ],
        F.max("days").alias("max_days"),
    )


def closure_survival(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate ``still_open`` per borough, at each duration in days that has a closure.

    Requests not closed before ``as_of`` are right-censored: they count as at risk up to their age at that time.
    """
    is_closed = coalesce(col("closed_date") < timestamp_ntz_literal(as_of), lit(False))
    observation_end = when(is_closed, col("closed_date")).otherwise(
        timestamp_ntz_literal(as_of)
    )
    histogram = (
        _filter_valid_lifecycle(requests)
        .groupBy("borough", days_between("created_date", observation_end).alias("days"))
        .agg(count("*").alias("leaving"), count_if(is_closed).alias("closures"))
    )
    window = Window.partitionBy("borough")
    survival_prob = product(1 - col("closures") / col("at_risk")).over(
        window.orderBy("days")
    )
    return (
        histogram.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(desc("days")))
        )
        .filter(col("closures") > 0)
        .select(
            "borough", "days", "at_risk", "closures", survival_prob.alias("still_open")
        )
    )


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Compute daily ``opened``, ``closed`` and ``backlog`` per borough, from the first creation date to the last."""
    event_days = array(day_of("created_date"), day_of("closed_date"))
    events = _filter_valid_lifecycle(requests).select(
        "borough", posexplode(event_days).alias("closing", "day")
    )
    daily_counts = materialize(
        events.dropna(subset="day")
        .groupBy("borough", "day")
        .agg(
            count_if(col("closing") == 0).alias("opened"),
            count_if(col("closing") == 1).alias("closed"),
        )
    )
    filled_counts = fill_gaps(
        daily_counts, "borough", "day", span_of=daily_counts.filter(col("opened") > 0)
    )
    backlog = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("borough").orderBy("day")
    )
    return filled_counts.withColumn("backlog", backlog)


def deadline_outcomes(
    requests: DataFrame, group_cols: Sequence[str], as_of: datetime
) -> DataFrame:
    """Count each group's requests by ``due_date`` outcome at ``as_of``, with mean hours late for overdue requests."""
    as_of_ts = timestamp_ntz_literal(as_of)
    due_date = col("due_date")
    closed_date = col("closed_date")
    conditions = {
        "no_deadline": due_date.isNull(),
        "on_time": closed_date <= least(as_of_ts, due_date),
        "closed_late": closed_date <= as_of_ts,
        "overdue": due_date < as_of_ts,
        "not_yet_due": lit(True),
    }
    first_match = coalesce(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    outcome = col("outcome")
    return (
        requests.withColumn("outcome", first_match)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("requests"),
            *[sum_if(outcome == name, lit(1)).alias(name) for name in conditions],
            avg(when(outcome == "overdue", hours_between(due_date, as_of_ts))).alias(
                "avg_overdue_hours"
            ),
        )
    )


def _filter_valid_lifecycle(requests: DataFrame) -> DataFrame:
    created = col("created_date")
    closed = col("closed_date")
    return requests.filter(
        created.isNotNull() & (closed.isNull() | (closed >= created))
    )
