"""Incremental update, backfill and repair jobs. Rerunning a job with the same ``out_dir`` resumes its progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    lit,
    struct,
    when,
)

from wardlens.functions.columns import quoted
from wardlens.functions.times import day_of, month_label, month_index
from wardlens.literals import create_arrow_df
from wardlens.operators import buildings, cleaning, versions
from wardlens.operators.calendar import filter_months, list_months
from wardlens.operators.restatements import report_by_day
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.incremental import (
    FILES_PER_TASK,
    PART,
    REMOVED,
    UpsertTable,
    PartitionedTable,
    key_range_partition,
)
from wardlens.sources.published import publish_parquet, resumable_run
from wardlens.workspace import materialize, resolve_output_folder

# Versions are ordered by update time, then by update ID; the remaining columns are only tie-breakers.
UPSERT_ORDER = [
    "updated_at",
    "update_id",
    "closed_date",
    "status",
    "complaint_type",
    "borough",
]
REFRESH_ORDER = [
    "updated_at",
    "update_id",
    "closed_date",
    "created_date",
    "complaint_type",
]

_FIRST_LOAD = "first load"


def upsert_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into ``current_requests``, which holds the latest version of each request.

    The table is initialized from the raw table. A merge writes only new keys and newer versions, so stale versions and
    redeliveries are no-ops. ``action`` marks each request as ``inserted``, ``updated`` or ``kept`` (unchanged).

    Rows are deduplicated in the table's partition order so that the same tasks can also write them.
    """
    table = _open_keyed_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_requests"
    )
    if not table.exists():
        baseline_df = table.arrange(
            versions.deduplicate_hot_keys(
                _read_baseline_versions(spark, data_dir), UPSERT_ORDER
            )
        )
        latest_df = versions.get_latest_versions(baseline_df, UPSERT_ORDER, [PART])
        table.merge(
            latest_df.withColumn("action", lit("kept")), _FIRST_LOAD, arranged=True
        )
    updates_df = inputs.updates(spark, data_dir).drop("received_at")
    affected_partitions = table.partitions_of(updates_df)
    existing_df = table.read(affected_partitions).select(
        "unique_key", *UPSERT_ORDER, "action"
    )
    upserts_df = versions.get_changes_to_upsert(
        table.with_partition(existing_df),
        table.with_partition(updates_df),
        UPSERT_ORDER,
        [PART],
    )
    action = when(col("previous.action") != "inserted", "updated").otherwise("inserted")
    table.merge(
        upserts_df.withColumn("action", action).drop("previous"),
        arranged=len(affected_partitions) <= FILES_PER_TASK,
    )
    return table.read().select(
        "unique_key",
        "updated_at",
        "closed_date",
        "status",
        "complaint_type",
        "borough",
        "action",
    )


def incremental_clean_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Incrementally refresh ``current_clean`` to match a full rebuild, batching the change feed by arrival month.

    Each batch is committed atomically with its label, so a restart resumes at the first unapplied batch. The label
    contains the month and row count, so a month that gains rows is reprocessed. Each batch reads and writes only the
    key-range partitions it affects.
    """
    table = _open_keyed_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_clean"
    )
    initial_load_label = f"{_FIRST_LOAD} of {study.kind.lower()} in {study.year}"
    if not table.exists():
        baseline_df = _to_clean_table_changes(
            _read_baseline_versions(spark, data_dir), study
        )
        table.merge(
            versions.get_latest_versions(baseline_df, ["version"]), initial_load_label
        )
    elif not table.has(initial_load_label):
        raise ValueError(
            f"{table.path} holds another study; it began with the {table.versions()[0].label}"
        )
    updates_df = inputs.updates(spark, data_dir)
    for month in list_months(updates_df, "received_at"):
        batch_label = f"{month.label} with {month.rows} rows"
        if not table.has(batch_label):
            batch_df = _to_clean_table_changes(
                filter_months(updates_df, "received_at", [month]).drop("received_at"),
                study,
            )
            existing_df = table.stored_rows(table.partitions_of(batch_df)).select(
                "unique_key", "version"
            )
            table.merge(
                versions.get_changes_to_upsert(existing_df, batch_df, ["version"]).drop(
                    "previous"
                ),
                batch_label,
            )
    return table.read().select(
        "unique_key",
        "created_date",
        "closed_date",
        "updated_at",
        "complaint_type",
        "closed_in_days",
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = "2023-10",
    last_month: str = "2024-12",
    months_per_step: int = 6,
) -> DataFrame:
    """Backfill a range of months in ``monthly_archive`` from the raw table and return statistics for every month.

    Partitions outside the range or without source rows are left untouched. Each batch overwrites up to
    ``months_per_step`` partitions; a restart resumes with the pending months.
    """
    month_col = month_label(month_index("created_date"))
    history_df = inputs.history(spark, data_dir).withColumn("month", month_col)
    raw_df = cleaning.select_fields(
        inputs.requests(spark, data_dir).withColumn("month", month_col),
        history_df.columns,
    )
    target = PartitionedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/monthly_archive",
        history_df.schema,
        "month",
    )
    if not target.exists():
        target.replace_partitions(history_df, _FIRST_LOAD)

    backfill_months = [
        month
        for month in list_months(raw_df, "created_date")
        if first_month <= month.label <= last_month
    ]
    with resumable_run(
        spark, target.path, (str(data_dir), first_month, last_month)
    ) as run_id:
        completed_partitions = target.partitions_written(run_id)
        pending_months = [
            month
            for month in backfill_months
            if month.label not in completed_partitions
        ]
        for start in range(0, len(pending_months), months_per_step):
            target.replace_partitions(
                filter_months(
                    raw_df,
                    "created_date",
                    pending_months[start : start + months_per_step],
                ),
                run_id,
            )

    is_backfilled = coalesce(
        col("month").isin([month.label for month in backfill_months]), lit(False)
    )
    return (
        target.read()
        .groupBy("month")
        .agg(
            count("*").alias("requests"),
            count_distinct("unique_key").alias("distinct_keys"),
            count("closed_date").alias("closed_requests"),
        )
        .withColumn("backfilled", is_backfilled)
    )


def request_status_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``status_periods`` with the SCD Type 2 status history of each request in the change feed."""
    periods_df = versions.status_periods(inputs.updates(spark, data_dir))
    return publish_parquet(
        periods_df, f"{resolve_output_folder(spark, out_dir)}/status_periods"
    )


def report_as_of_each_day(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return snapshots of the borough report at baseline and after each change feed day, to explain restatements."""
    updates_df = (
        inputs.updates(spark, data_dir)
        .withColumn("day", day_of("received_at"))
        .drop("received_at")
    )
    baseline_day, last_day = updates_df.agg(
        date_sub(F.min("day"), 1), F.max("day")
    ).first()
    versions_df = (
        _read_baseline_versions(spark, data_dir)
        .withColumn("day", lit(baseline_day).cast("date"))
        .unionByName(updates_df)
    )
    date_bounds_df = create_arrow_df(spark, [(baseline_day,), (last_day,)], "day date")
    return report_by_day(
        versions_df,
        [*REFRESH_ORDER, "borough"],
        cleaning.is_in_study_scope(study.kind, study.year),
        date_bounds_df,
    )


def fill_missing_coordinates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``repaired_history``, imputing missing or invalid coordinates with the building's most frequent ones.

    Returns the requests that needed imputation, with ``filled`` indicating whether it succeeded.
    """
    history_df = inputs.history(spark, data_dir)
    imputed_df = materialize(buildings.impute_coordinates(history_df))
    repaired_df = history_df.filter(buildings.has_valid_coordinates()).unionByName(
        imputed_df.drop("filled")
    )
    publish_parquet(
        repaired_df, f"{resolve_output_folder(spark, out_dir)}/repaired_history"
    )
    return imputed_df.select("unique_key", "bbl", "latitude", "longitude", "filled")


def _open_keyed_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, ["unique_key"], partition=key_range_partition())


def _read_baseline_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table with a null ``update_id``, so change feed rows take precedence when timestamps tie."""
    return inputs.requests(spark, data_dir).withColumn(
        "update_id", lit(None).cast("long")
    )


def _to_clean_table_changes(requests: DataFrame, study: Study) -> DataFrame:
    """Convert each request version to a change record for the clean table.

    Out-of-scope requests become tombstones that retain ``version``, so stale updates cannot reinsert them.
    Their payload columns are set to null here, before any shuffle.
    """
    is_in_scope = cleaning.is_in_study_scope(study.kind, study.year)
    flagged_df = requests.withColumns(
        {"version": struct(*REFRESH_ORDER), REMOVED: ~is_in_scope.eqNullSafe(True)}
    )
    clean_df = cleaning.add_closed_in_days(
        cleaning.lowercase_values(flagged_df.drop("update_id"), "complaint_type")
    )
    payload_columns = [
        quoted(name)
        for name in clean_df.columns
        if name not in ("unique_key", "version", REMOVED)
    ]
    return clean_df.selectExpr(
        "unique_key",
        *[f"IF({REMOVED}, NULL, {name}) AS {name}" for name in payload_columns],
        "version",
        REMOVED,
    )
