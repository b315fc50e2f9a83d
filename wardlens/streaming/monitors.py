"""Streaming reports on the change feed.

Late events are always counted, so no watermarks are used. Deduplication state lives in Spark's state store, partitioned
by ID, and each micro-batch writes only the report rows that it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    sequence,
    struct,
    upper,
    when,
)

from wardlens import schema
from wardlens.functions.geo import cell_centre
from wardlens.functions.numbers import sum_if
from wardlens.functions.text import contains_text, equals_any
from wardlens.functions.times import day_of, hours
from wardlens.operators import cleaning, quality, reports, versions
from wardlens.operators.grid import CELL_COLS, LOCATION, located
from wardlens.operators.ranking import top_per_group
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.incremental import UpsertTable, key_range_partition
from wardlens.sources.published import Output, publish_parquet
from wardlens.streaming.runner import TriggerConfig, run_stream, read_table_stream
from wardlens.workspace import materialize, resolve_output_folder


def stream_borough_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``borough_shares/report``: total and open complaints matching ``study.kind`` per borough.

    Only the latest version of a request counts: a superseded version is subtracted and its replacement is added.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/borough_shares"
    report_table = Output(spark, f"{folder}/report")
    current_table = UpsertTable(
        spark, f"{folder}/current", ["unique_key"], partition=key_range_partition()
    )
    order_cols = ["updated_at", "update_id"]
    request_state = struct(
        upper("borough").alias("borough"), col("closed_date").isNull().alias("is_open")
    )
    in_scope_state = when(
        contains_text("complaint_type", study.kind), request_state
    ).alias("standing")
    updates_df = _read_updates_stream(spark, data_dir, pace).select(
        "unique_key", *order_cols, in_scope_state
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = (
            current_table.read(current_table.partitions_of(batch_df))
            if current_table.exists()
            else None
        )
        upserts_df = materialize(
            versions.get_changes_to_upsert(existing_df, batch_df, order_cols)
        )
        # Publish the report before the upsert, because its deltas depend on the versions stored before this batch.
        if not report_table.has(label):
            counts_df = _signed_counts_by_borough(upserts_df, "standing", 1).union(
                _signed_counts_by_borough(upserts_df, "previous.standing", -1)
            )
            if report_table.exists():
                counts_df = counts_df.union(
                    report_table.read().select(*counts_df.columns)
                )
            totals_df = _sum_by(counts_df, ["borough"]).filter(
                col("total_complaints") > 0
            )
            publish_parquet(
                reports.add_percentage_share(totals_df), report_table.path, label=label
            )
        current_table.merge(upserts_df.drop("previous"), label)

    run_stream(updates_df, write_batch, folder, pace)
    return report_table.read()


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    late_after_hours: int = 72,
) -> DataFrame:
    """Maintain ``daily_volume/counts``: updates and closures per day and borough.

    Updates delayed by more than ``late_after_hours`` are counted separately and appended to ``daily_volume/late``.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/daily_volume"
    keys = ["day", "borough"]
    counts_table = UpsertTable(spark, f"{folder}/counts", keys)
    late_table = Output(spark, f"{folder}/late")
    is_late = col("received_at") > col("updated_at") + hours(late_after_hours)
    # Only the few late updates need their full payload, so omit it from the rest to reduce shuffle size.
    updates_df = (
        _read_updates_stream(spark, data_dir, pace)
        .dropna(subset="updated_at")
        .select(
            "update_id",
            day_of("updated_at").alias("day"),
            upper("borough").alias("borough"),
            equals_any("status", ["closed"]).alias("closes"),
            when(is_late, struct("*")).alias("late"),
        )
        .dropDuplicates(["update_id"])
    )
    is_on_time = col("late").isNull()

    def write_batch(batch_df: DataFrame, label: str) -> None:
        late_table.append(batch_df.filter(~is_on_time).select("late.*"), label)
        batch_counts_df = batch_df.groupBy(*keys).agg(
            count_if(is_on_time).alias("updates"),
            count_if(is_on_time & col("closes")).alias("closures"),
            count_if(~is_on_time).alias("late_updates"),
        )
        counts_table.merge(
            _sum_by(counts_table.with_stored(batch_counts_df, "day"), keys), label
        )

    run_stream(updates_df, write_batch, folder, pace)
    return counts_table.read()


def stream_hotspots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    pace: TriggerConfig = TriggerConfig(),
    window_days: int = 7,
    k: int = 5,
) -> DataFrame:
    """Maintain ``hotspots/leaders``: the top ``k`` grid cells per sliding window by distinct ``study.kind`` requests.

    Counts never decrease, so only a window's previous top cells and the cells updated in this batch need ranking.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/hotspots"
    top_cells_table = UpsertTable(spark, f"{folder}/leaders", ["window_start"])
    day = day_of("created_date")
    bins = [
        cell_centre(coordinate, study.cell_decimals).alias(name)
        for coordinate, name in zip(LOCATION, CELL_COLS)
    ]
    counts_df = (
        located(
            cleaning.filter_by_kind(
                _read_updates_stream(spark, data_dir, pace), study.kind
            )
        )
        .select(
            explode(sequence(date_sub(day, window_days - 1), day)).alias(
                "window_start"
            ),
            *bins,
            "unique_key",
        )
        .dropDuplicates()
        .groupBy("window_start", *CELL_COLS)
        .agg(count("*").alias("requests"))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        grouped_candidates = top_cells_table.with_stored(
            batch_df, "window_start"
        ).groupBy("window_start", *CELL_COLS)
        latest_df = grouped_candidates.agg(F.max("requests").alias("requests"))
        top_cells_table.merge(
            top_per_group(
                latest_df, ["window_start"], [desc("requests"), *CELL_COLS], k
            ).drop("place"),
            label,
        )

    run_stream(counts_df, write_batch, folder, pace, mode="update")
    return top_cells_table.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``quality/report``: deliveries, redeliveries and lifecycle rule violations per arrival date."""
    folder = f"{resolve_output_folder(spark, out_dir)}/quality"
    report_table = UpsertTable(spark, f"{folder}/report", ["day"])
    rules = quality.lifecycle_rules()
    updates_df = _read_updates_stream(spark, data_dir, pace).select(
        "update_id",
        day_of("received_at").alias("day"),
        *[is_violated.alias(rule) for rule, is_violated in rules.items()],
    )
    # Union deduplicated rows with all raw rows (null update_id). Redeliveries are the difference between the counts.
    is_first_delivery = col("update_id").isNotNull()
    daily_counts_df = (
        updates_df.dropDuplicates(["update_id"])
        .unionByName(updates_df.select("day"), allowMissingColumns=True)
        .groupBy("day")
        .agg(
            count_if(is_first_delivery).alias("deliveries"),
            (count_if(~is_first_delivery) - count_if(is_first_delivery)).alias(
                "redeliveries"
            ),
            *[count_if(rule).alias(rule) for rule in rules],
        )
    )
    run_stream(daily_counts_df, report_table.merge, folder, pace, mode="update")
    return report_table.read()


def _read_updates_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return read_table_stream(
        spark, data_dir, inputs.UPDATES, schema.UPDATES_SCHEMA, pace
    )


def _signed_counts_by_borough(
    upserts_df: DataFrame, state_col: str, sign: int
) -> DataFrame:
    return (
        upserts_df.filter(col(state_col).isNotNull())
        .groupBy(col(state_col)["borough"].alias("borough"))
        .agg(
            F.sum(lit(sign)).alias("total_complaints"),
            sum_if(col(state_col)["is_open"], lit(sign)).alias("open_complaints"),
        )
    )


def _sum_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
