"""Streaming ingestion of portal extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from wardlens import schema
from wardlens.operators import cleaning, downloads
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.published import Output
from wardlens.streaming.runner import (
    TriggerConfig,
    read_landed_csv_stream,
    run_stream,
    read_table_stream,
)
from wardlens.workspace import resolve_output_folder

CLEAN_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "borough",
    "closed_in_days",
]


def stream_ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    pace: TriggerConfig = TriggerConfig(),
    landing_dir: str | None = None,
) -> DataFrame:
    """Append cleaned records to ``ingest/clean``, deduplicating across overlapping extracts.

    Reads the extracts table or, if ``landing_dir`` is set, the CSV files in that folder. Invalid records are written
    to ``ingest/quarantine``.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/ingest"
    clean_table = Output(spark, f"{folder}/clean")
    quarantine_table = Output(spark, f"{folder}/quarantine")
    if landing_dir:
        extracts_df = read_landed_csv_stream(spark, landing_dir, pace)
    else:
        extracts_df = read_table_stream(
            spark, data_dir, inputs.EXTRACTS, schema.DOWNLOADS_SCHEMA, pace
        )

    # Keep valid and rejected records in one stream so that each file is parsed only once.
    is_valid = col("reason").isNull()
    filtered_df = downloads.parse_records(extracts_df).filter(
        ~is_valid | cleaning.is_in_study_scope(study.kind, study.year)
    )
    records_df = cleaning.add_closed_in_days(
        cleaning.lowercase_values(filtered_df, "complaint_type")
    ).select(
        when(is_valid, struct(*CLEAN_COLUMNS)).alias("request"),
        when(~is_valid, struct(*downloads.REJECTION_COLUMNS)).alias("rejection"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        quarantine_table.append(
            batch_df.dropna(subset="rejection").select("rejection.*"), label
        )
        clean_table.append(batch_df.dropna(subset="request").select("request.*"), label)

    run_stream(records_df.dropDuplicates(), write_batch, folder, pace)
    return clean_table.read()
