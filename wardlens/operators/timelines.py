"""Sessionization and temporal joins over requests in the same building.

A self-join or a single window per lot would fail under heavy skew, such as one lot with a third of all requests.
Each lot's timeline is therefore split into time buckets (slots). Requests are only compared within a bucket, and
context from the rest of the timeline comes from one summary row per bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from wardlens.functions.numbers import sum_if
from wardlens.functions.text import contains_text
from wardlens.functions.times import day_of, hours, hours_between, time_bucket
from wardlens.operators.joins import skew_join, shuffle_hash_join
from wardlens.operators.ranking import global_aggregate
from wardlens.workspace import materialize

# Time buckets per join period, sized so that each visit bucket's match range spans at most two periods.
_SLOTS_PER_PERIOD = 4


def episodes(requests: DataFrame, gap_hours: int = 48) -> DataFrame:
    """Sessionize each lot's requests, starting a new episode after more than ``gap_hours`` of inactivity.

    Return one row per episode: ``bbl``, ``first_created``, ``last_created`` and the distinct key count ``requests``.
    The bucket width equals the gap, so a bucket never spans two episodes. The input is scanned more than once.
    """
    bucketed = requests.dropna(subset=["bbl", "created_date"]).withColumn(
        "slot", time_bucket("created_date", gap_hours)
    )
    bounds = bucketed.groupBy("bbl", "slot").agg(
        F.min("created_date").alias("first"), F.max("created_date").alias("last")
    )
    lot_window = Window.partitionBy("bbl").orderBy("slot")
    is_new_episode = col("first") > lag("last").over(lot_window) + hours(gap_hours)
    episode_ids = bounds.withColumn("after_gap", is_new_episode).select(
        "bbl", "slot", count_if("after_gap").over(lot_window).alias("episode")
    )
    return (
        skew_join(bucketed, episode_ids, ["bbl", "slot"])
        .groupBy("bbl", "episode")
        .agg(
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
            count_distinct("unique_key").alias("requests"),
        )
        .drop("episode")
    )


def repeat_after_closure(requests: DataFrame, within_hours: int = 720) -> DataFrame:
    """Count each lot's ``closures`` and those followed by another request in ``within_hours``, with the mean delay."""
    valid_requests = materialize(
        requests.dropna(subset=["bbl", "created_date"]).select(
            "bbl", "unique_key", "created_date", "closed_date"
        )
    )
    closures = valid_requests.filter(
        col("closed_date") >= col("created_date")
    ).withColumnRenamed("closed_date", "time")
    event_times = (
        valid_requests.select("bbl", col("created_date").alias("time"), "unique_key")
        .unionByName(closures.select("bbl", "time"), allowMissingColumns=True)
        .groupBy("bbl", "time")
        .agg(F.min("unique_key").alias("low"), F.max("unique_key").alias("high"))
    )
    lookaheads = _summarize_next_creations(event_times)
    next_created = coalesce(
        _first_other_request_time("today"), _first_other_request_time("later")
    )
    delay = when(
        next_created <= col("time") + hours(within_hours),
        hours_between("time", next_created),
    )
    return (
        skew_join(closures, lookaheads, ["bbl", "time"])
        .groupBy("bbl")
        .agg(
            count("*").alias("closures"),
            count(delay).alias("came_back"),
            (count(delay) / count("*")).alias("return_rate"),
            avg(delay).alias("avg_hours_to_return"),
        )
    )


def cross_sell_types(
    requests: DataFrame, kind: str, within_hours: int = 168
) -> DataFrame:
    """Count the visits (requests of ``kind``) that co-occur with each other complaint type in the same lot.

    Requests co-occur if they are at most ``within_hours`` apart. Visits are aggregated by lot and time, and other
    requests only by type. The other requests are then shuffled once, to join with the per-bucket visit summaries.
    Individual visits are checked only where a type matches part of a bucket.
    """
    valid_requests = requests.dropna(subset=["bbl", "created_date", "complaint_type"])
    is_visit = contains_text("complaint_type", kind)
    counts = materialize(
        valid_requests.groupBy(
            when(~is_visit, col("complaint_type")).alias("complaint_type"),
            when(is_visit, col("bbl")).alias("bbl"),
            when(is_visit, col("created_date")).alias("visit_time"),
        ).agg(count("*").alias("rows"))
    )
    visits = counts.dropna(subset="visit_time").select(
        "bbl",
        time_bucket("visit_time", within_hours).alias("slot"),
        "visit_time",
        "rows",
    )
    bucket_matches = materialize(
        _match_visits_by_slot(valid_requests.filter(~is_visit), visits, within_hours)
    )
    in_range = (col("visit_time") <= col("until")) | (col("visit_time") >= col("since"))
    partial_matches = skew_join(
        visits, bucket_matches.filter(~col("whole_slot")), ["bbl", "slot"]
    ).filter(in_range)
    match_counts = (
        bucket_matches.filter("whole_slot")
        .select("complaint_type", "bbl", "visits")
        .union(partial_matches.select("complaint_type", "bbl", "rows"))
        .groupBy("complaint_type")
        .agg(
            F.sum("visits").alias("visits_met"), count_distinct("bbl").alias("lots_met")
        )
    )
    total_visits = global_aggregate(
        counts, sum_if(col("visit_time").isNotNull(), "rows")
    )
    return (
        counts.dropna(subset="complaint_type")
        .select("complaint_type", col("rows").alias("type_requests"))
        .join(match_counts, "complaint_type", "left")
        .fillna(0)
        .withColumn("attach_rate", try_divide("visits_met", total_visits))
    )


def _match_visits_by_slot(
    other_requests: DataFrame, visits: DataFrame, within_hours: int
) -> DataFrame:
    """Return the visit count and matched time range for each visit bucket and matching type in ``other_requests``.

    The bucket width equals the time tolerance, so a type matches either every visit in the bucket (``whole_slot``)
    or only those at or before ``until`` and those at or after ``since``.
    """
    created = col("created_date")
    first = col("first")
    last = col("last")
    tolerance = hours(within_hours)
    period_hours = _SLOTS_PER_PERIOD * within_hours
    periods = sequence(
        time_bucket(first - tolerance, period_hours),
        time_bucket(last + tolerance, period_hours),
    )
    visit_buckets = (
        visits.groupBy("bbl", "slot")
        .agg(
            F.sum("rows").alias("visits"),
            F.min("visit_time").alias("first"),
            F.max("visit_time").alias("last"),
        )
        .withColumn("period", explode(periods))
    )
    candidates = other_requests.select(
        "bbl",
        "complaint_type",
        created,
        time_bucket(created, period_hours).alias("period"),
    )
    return (
        shuffle_hash_join(
            candidates, visit_buckets, ["bbl", "period"], lookup_rows=2 * visits.count()
        )
        .filter(created.between(first - tolerance, last + tolerance))
        .groupBy("bbl", "slot", "complaint_type", "visits")
        .agg(
            F.max(created.between(last - tolerance, first + tolerance)).alias(
                "whole_slot"
            ),
            F.max(when(created < last - tolerance, created + tolerance)).alias("until"),
            F.min(when(created > first + tolerance, created - tolerance)).alias(
                "since"
            ),
        )
    )


def _summarize_next_creations(event_times: DataFrame) -> DataFrame:
    """For each lot and event time, summarize subsequent requests on the same day (``today``) and on ``later`` days.

    Each lookahead struct holds the earliest creation ``time``, the ``key`` created then (null if there are several),
    and the ``other_time`` at which a different key first appears. This is enough to exclude a request's own versions.
    """
    creation_summary = struct(
        "time",
        when(col("low") == col("high"), col("low")).alias("key"),
        lit(None).cast("timestamp_ntz").alias("other_time"),
    )
    events = event_times.withColumns(
        {"day": day_of("time"), "own": when(col("low").isNotNull(), creation_summary)}
    )
    intraday = materialize(
        _add_lookahead(events, ["bbl", "day"], "time").withColumnRenamed(
            "ahead", "today"
        )
    )
    day_summary = F.min("own").withField("other_time", F.min("turn"))
    daily = _add_lookahead(
        intraday.groupBy("bbl", "day").agg(day_summary.alias("own")), ["bbl"], "day"
    )
    later_days = daily.select("bbl", "day", col("ahead").alias("later"))
    return skew_join(intraday, later_days, ["bbl", "day"]).select(
        "bbl", "time", "today", "later"
    )


def _add_lookahead(pieces: DataFrame, scope: list[str], order: str) -> DataFrame:
    """Add ``ahead``, a lookahead struct combining the ``own`` structs of all later rows in the ``scope`` partition.

    Also add ``turn``, the earliest time from the current row onwards at which a different key appears.
    """
    window = (
        Window.partitionBy(*scope)
        .orderBy(desc(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    current, lookahead = col("own"), col("ahead")
    key_change_time = when(
        current.isNotNull() & ~current["key"].eqNullSafe(lookahead["key"]),
        lookahead["time"],
    )
    return (
        pieces.withColumn("ahead", F.min("own").over(window))
        .withColumn("turn", coalesce(current["other_time"], key_change_time))
        .withColumn(
            "ahead", lookahead.withField("other_time", F.min("turn").over(window))
        )
    )


def _first_other_request_time(lookahead_col: str) -> Column:
    """Return the earliest creation time in a lookahead struct, excluding the current row's ``unique_key``."""
    lookahead = col(lookahead_col)
    return when(
        lookahead["key"] == col("unique_key"), lookahead["other_time"]
    ).otherwise(lookahead["time"])
