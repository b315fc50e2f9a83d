"""Deduplication, change detection, status history and reconciliation for versioned requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardlens.functions.times import hours_between, time_bucket
from wardlens.operators.calendar import filter_months, list_months
from wardlens.operators.joins import prefilter_by_keys, skew_join
from wardlens.operators.ranking import top_per_group

# Number of hash buckets for counting keys, so hot key detection uses constant memory regardless of table size.
KEY_BUCKETS = 10_000

# A bucket contains a hot key if its row count exceeds both twice the mean and this minimum.
MIN_HOT_ROWS = 100


def get_latest_versions(
    versions: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each ``unique_key``, ordered by ``order_cols`` descending with nulls last.

    Each input task keeps only its top row per key before the shuffle. A row hash breaks any remaining ties, so the
    result does not depend on input order.

    ``partition_cols`` names helper columns derived from the key. Each task's output is sorted by them, and input that
    is already partitioned by them and the key is not shuffled again.
    """
    hash_cols = sorted(name for name in versions.columns if name not in partition_cols)
    sort_order = [*map(desc_nulls_last, order_cols), xxhash64(*hash_cols)]
    return top_per_group(versions, [*partition_cols, "unique_key"], sort_order, 1).drop(
        "place"
    )


def deduplicate_hot_keys(versions: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Keep only the latest version of each hot key before repartitioning by key. Triggers one job to count the keys."""
    bucket = pmod(xxhash64("unique_key"), KEY_BUCKETS)
    bucket_sizes = dict(versions.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_sizes.values()) / KEY_BUCKETS, MIN_HOT_ROWS)
    hot_buckets = [
        bucket_id
        for bucket_id, row_count in bucket_sizes.items()
        if row_count > threshold
    ]
    if not hot_buckets:
        return versions
    is_hot = bucket.isin(hot_buckets)
    return versions.filter(~is_hot).unionByName(
        get_latest_versions(versions.filter(is_hot), order_cols)
    )


def get_changes_to_upsert(
    target: DataFrame | None,
    updates: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest update per key, if the key is new or the update is newer than the target row by ``order_cols``.

    ``target`` has one row per key, or is None on the initial load. The matching target row is returned in the struct
    ``previous``, which is null for a new key. When ``updates`` is small, only target rows with matching keys are
    shuffled. Both tables must contain ``partition_cols``; see ``get_latest_versions``.
    """
    join_keys = [*partition_cols, "unique_key"]
    filtered_target = (
        updates.limit(0)
        if target is None
        else prefilter_by_keys(target, updates.select("unique_key"))
    )
    previous = filtered_target.select(*join_keys, struct("*").alias("previous"))
    is_newer = struct(*order_cols) > struct(
        *[f"previous.{name}" for name in order_cols]
    )
    candidates = get_latest_versions(updates, order_cols, partition_cols).join(
        previous, join_keys, "left"
    )
    return candidates.filter(col("previous").isNull() | is_newer)


def status_periods(updates: DataFrame) -> DataFrame:
    """Return one row per request and run of the same status, with ``valid_from``, ``valid_to`` and a ``versions`` count.

    Runs are first computed per request and hour. Only the first and last run of an hour can cross its boundaries, so
    the request-level window processes at most two rows per hour, regardless of the number of versions.
    """
    versions = (
        updates.filter(col("updated_at").isNotNull())
        .groupBy("unique_key", col("updated_at").alias("valid_from"))
        .agg(max_by(lower("status"), "update_id").alias("status"))
        .withColumns({"hour": time_bucket("valid_from", 1), "versions": lit(1)})
    )
    hour_window = Window.partitionBy("unique_key", "hour").orderBy("valid_from")
    hourly_runs = _merge_runs(versions, ["unique_key", "hour"], lit(False)).withColumns(
        {
            "valid_to": lead("valid_from").over(hour_window),
            "opens_hour": row_number().over(hour_window) == 1,
        }
    )
    is_interior = ~col("opens_hour") & col("valid_to").isNotNull()
    end_within_hour = max_by("valid_to", "valid_from").alias("valid_to")
    merged_runs = _merge_runs(
        hourly_runs.filter(~is_interior),
        ["unique_key"],
        ~col("opens_hour"),
        end_within_hour,
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("unique_key").orderBy("valid_from")
    )
    columns = ["unique_key", "valid_from", "valid_to", "status", "versions"]
    boundary_runs = merged_runs.withColumn(
        "valid_to", coalesce("valid_to", next_valid_from)
    )
    return boundary_runs.select(*columns).union(
        hourly_runs.filter(is_interior).select(*columns)
    )


def status_events(updates: DataFrame) -> DataFrame:
    """Map timestamped status updates to ``unique_key``, ``updated_at`` and ``stage`` (open, closed or other)."""
    status = lower("status")
    stage = when(status.isin("open", "closed"), status).otherwise("other")
    return updates.dropna(subset=["updated_at", "status"]).select(
        "unique_key", "updated_at", stage.alias("stage")
    )


def response_times(events: DataFrame) -> DataFrame:
    """Compute each request's first open time and hours to first response and first closure from ``status_events``."""
    event_time = col("updated_at")
    stage = col("stage")
    open_times = (
        events.filter(stage == "open")
        .groupBy("unique_key")
        .agg(F.min(event_time).alias("opened_at"))
    )
    return (
        skew_join(events, open_times, ["unique_key"])
        .filter(event_time >= col("opened_at"))
        .groupBy("unique_key", "opened_at")
        .agg(
            hours_between("opened_at", F.min(when(stage != "open", event_time))).alias(
                "hours_to_response"
            ),
            hours_between(
                "opened_at", F.min(when(stage == "closed", event_time))
            ).alias("hours_to_close"),
        )
    )


def reconcile(
    history: DataFrame, raw: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return each key's row count in both tables and whether ``compare_cols`` match, for the months both tables cover.

    Uses a union and aggregation instead of a join, so duplicate keys cannot cause fan-out.
    """
    common_months = list_months(
        filter_months(history, "created_date", list_months(raw, "created_date")),
        "created_date",
    )
    history_side, raw_side = (
        filter_months(df, "created_date", common_months).select(
            "unique_key", *compare_cols, lit(archived).alias("archived")
        )
        for df, archived in ((history, True), (raw, False))
    )
    variants = (
        history_side.union(raw_side)
        .groupBy("unique_key", *compare_cols)
        .agg(
            count_if("archived").alias("in_history"),
            count_if(~col("archived")).alias("in_raw"),
        )
    )
    match_status = (
        when(F.sum("in_raw") == 0, "history_only")
        .when(F.sum("in_history") == 0, "raw_only")
        .when(F.min(least("in_history", "in_raw")) > 0, "same")
        .otherwise("changed")
    )
    return variants.groupBy("unique_key").agg(
        F.sum("in_history").alias("history_rows"),
        F.sum("in_raw").alias("raw_rows"),
        match_status.alias("verdict"),
    )


def _merge_runs(
    df: DataFrame,
    partition_cols: Sequence[str],
    force_new_run: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge consecutive rows with the same status within each partition, except where ``force_new_run`` is true."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    is_run_start = force_new_run | ~col("status").eqNullSafe(lag("status").over(window))
    return (
        df.withColumn("starts", is_run_start)
        .withColumn("run", count_if("starts").over(window))
        .groupBy(*partition_cols, "run", "status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("versions").alias("versions"),
            *extra_aggs,
        )
    )
