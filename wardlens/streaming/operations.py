"""Streaming jobs that maintain operational tables for technician dispatch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from wardlens import schema
from wardlens.functions.text import equals_any
from wardlens.functions.times import hours, month_index
from wardlens.operators import cleaning, sites, timelines, versions
from wardlens.operators.grid import LOCATION
from wardlens.operators.joins import semi_join_keys, lookup_join
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.incremental import (
    REMOVED,
    AppendTable,
    UpsertTable,
    key_range_partition,
)
from wardlens.sources.published import Output
from wardlens.streaming.runner import TriggerConfig, run_stream, read_table_stream
from wardlens.workspace import materialize, resolve_output_folder

_EPISODE = ["bbl", "first_created", "last_created"]


def stream_site_dispatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the nearest site serving each newly opened request to ``dispatch/routes``, once per ``update_id``."""
    folder = f"{resolve_output_folder(spark, out_dir)}/dispatch"
    routes_table = Output(spark, f"{folder}/routes")
    areas_df = sites.service_areas(inputs.sites(spark, data_dir))
    open_events_df = (
        cleaning.filter_by_kind(
            read_table_stream(
                spark, data_dir, inputs.UPDATES, schema.UPDATES_SCHEMA, pace
            ),
            study.kind,
        )
        .filter(equals_any("status", ["open"]))
        .select("update_id", "unique_key", *LOCATION)
        .dropDuplicates(["update_id"])
    )
    run_stream(
        open_events_df,
        lambda batch_df, label: routes_table.append(
            sites.dispatch(batch_df, areas_df), label
        ),
        folder,
        pace,
    )
    return routes_table.read()


def stream_outage_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    pace: TriggerConfig = TriggerConfig(),
    gap_hours: int = 48,
) -> DataFrame:
    """Maintain ``outages/episodes`` by sessionising each building's calls, so repeat reports of a fault count once.

    A late call can merge two episodes, which requires recounting their distinct requests. Calls are therefore stored
    in a table rather than in per-building state, so a high-volume building can be spread across tasks. Both tables are
    partitioned by month, and each batch reads only the months from its earliest affected episode onwards.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/outages"
    calls_table = AppendTable(
        spark, f"{folder}/calls", partition=month_index("created_date")
    )
    episodes_table = UpsertTable(
        spark, f"{folder}/episodes", _EPISODE, partition=month_index("last_created")
    )
    calls_df = (
        cleaning.filter_by_kind(
            read_table_stream(
                spark, data_dir, inputs.REQUESTS, schema.REQUESTS_SCHEMA, pace
            ),
            study.kind,
        )
        .dropna(subset=["bbl", "created_date"])
        .select("bbl", "created_date", "unique_key")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        calls_table.merge(batch_df.distinct(), label)
        if episodes_table.exists():
            changes_df = _recompute_episodes(
                episodes_table, calls_table, batch_df, gap_hours
            )
        else:
            changes_df = timelines.episodes(calls_table.read(), gap_hours).withColumn(
                REMOVED, lit(False)
            )
        episodes_table.merge(changes_df, label)

    run_stream(calls_df, write_batch, folder, pace)
    return episodes_table.read()


def stream_open_to_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``response_times/timings``: hours from opening to first response and first closure per request.

    A close event can arrive before its open event, so status events are stored in a table. Each batch recomputes the
    timings of the requests it contains, reading only their key range partitions.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/response_times"
    events_table = AppendTable(
        spark, f"{folder}/events", partition=key_range_partition()
    )
    timings_table = UpsertTable(
        spark, f"{folder}/timings", ["unique_key"], partition=key_range_partition()
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        events_table.merge(batch_df.distinct(), label)
        affected_events_df = semi_join_keys(
            events_table.read(events_table.partitions_of(batch_df)),
            batch_df.select("unique_key"),
        )
        timings_table.merge(
            versions.response_times(materialize(affected_events_df)), label
        )

    updates_df = read_table_stream(
        spark, data_dir, inputs.UPDATES, schema.UPDATES_SCHEMA, pace
    )
    run_stream(versions.status_events(updates_df), write_batch, folder, pace)
    return timings_table.read()


def _recompute_episodes(
    episodes_table: UpsertTable,
    calls_table: AppendTable,
    new_calls_df: DataFrame,
    gap_hours: int,
) -> DataFrame:
    """Recompute each building's episodes in the time range affected by new calls, with tombstones for stale ones."""
    start = col("first_created")
    end = col("last_created")
    gap = hours(gap_hours)
    batch_ranges_df = new_calls_df.groupBy("bbl").agg(
        F.min("created_date").alias("since"), F.max("created_date").alias("until")
    )
    min_month = batch_ranges_df.agg(F.min(month_index(col("since") - gap))).first()[0]
    candidates_df = episodes_table.read(
        {
            month
            for month in episodes_table.partitions()
            if min_month is not None and month >= min_month
        }
    )
    is_within_gap = (end + gap >= col("since")) & (start - gap <= col("until"))
    affected_df = materialize(
        lookup_join(candidates_df, batch_ranges_df, ["bbl"])
        .filter(is_within_gap)
        .drop("since", "until")
    )

    time_ranges = batch_ranges_df.union(affected_df.select(*_EPISODE)).groupBy("bbl")
    time_ranges = materialize(
        time_ranges.agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    months = (
        time_ranges.select(
            explode(sequence(month_index("since"), month_index("until")))
        )
        .distinct()
        .collect()
    )
    calls_df = lookup_join(
        calls_table.read({month for (month,) in months}), time_ranges, ["bbl"]
    )
    calls_df = calls_df.filter(col("created_date").between(col("since"), col("until")))
    recomputed_df = materialize(timelines.episodes(materialize(calls_df), gap_hours))
    stale_df = affected_df.join(recomputed_df, _EPISODE, "left_anti")
    return recomputed_df.withColumn(REMOVED, lit(False)).unionByName(
        stale_df.withColumn(REMOVED, lit(True))
    )
