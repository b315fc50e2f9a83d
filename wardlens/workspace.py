"""Utilities for the shared folder that stores checkpoints and, by default, job outputs."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETTING_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="wardlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared folder."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/wardlens-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Run ``materialize`` and have Spark delete this step's shuffle files without waiting for garbage collection.

    Spark reads the setting when a DataFrame is created, so the original session value is restored before execution.
    """
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        original_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
    return materialize(cleanup_enabled_df)
