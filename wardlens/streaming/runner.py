"""File stream readers and a micro-batch runner with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardlens.sources.filesystem import is_file
from wardlens.sources.inputs import table_path
from wardlens.sources.landing import CSV_GLOB_OPTIONS, files_to_extracts


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If set, the query runs indefinitely. By
            default it processes the available files and stops, and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    path = table_path(data_dir, table_name)
    if is_file(spark, path):
        # The file stream source rejects a single-file path, so use a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return _create_stream_reader(spark, trigger_config).schema(schema).parquet(path)


def read_landed_csv_stream(
    spark: SparkSession, landing_dir: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the CSV files in ``landing_dir``, reading each in full as one successfully downloaded extract."""
    return files_to_extracts(
        _create_stream_reader(spark, trigger_config).text(
            landing_dir, wholetext=True, **CSV_GLOB_OPTIONS
        )
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> None:
    """Call ``write_batch(batch_df, label)`` for each micro-batch, checkpointing offsets and state under ``folder``.

    On restart, an interrupted batch is replayed with the same rows and label. Published tables skip labels that are
    already committed, so each batch takes effect exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Streaming state only advances once the whole batch is computed, so force it even with nothing to write.
            batch_df.count()
            write_batch(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    query = writer.trigger(**trigger_options).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    # By default Spark ignores a new file whose modification time is a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        if trigger_config.files_per_batch
        else reader
    )
