"""Data quality checks on downloads and stored tables. None of them modifies or drops rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.operators import downloads, quality, versions
from wardlens.plans.selections import geo_points
from wardlens.settings import Study
from wardlens.sources import inputs


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each lifecycle rule in the raw and history tables."""
    raw_report, history_report = (
        quality.quality_report(read(spark, data_dir)).select(
            lit(source).alias("source"), "*"
        )
        for source, read in (
            (inputs.REQUESTS, inputs.requests),
            (inputs.HISTORY, inputs.history),
        )
    )
    return raw_report.union(history_report)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table's columns in schema order, with their types and null counts."""
    return quality.profile_columns(inputs.requests(spark, data_dir))


def require_points(
    spark: SparkSession, data_dir: str, study: Study = Study(), minimum: int = 1
) -> DataFrame:
    """Return the study's map points, failing if there are fewer than the ``minimum`` needed for site selection."""
    description = f"located '{study.kind}' requests in {study.area} in {study.year}"
    return quality.require_rows(
        geo_points(spark, data_dir, study), minimum, description
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a normalized, unique column name for each header field of each successful download."""
    return downloads.header_names(inputs.downloads(spark, data_dir))


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download as failed, empty, a duplicate of an earlier one, ragged (uneven field counts) or ok."""
    return downloads.audit(inputs.downloads(spark, data_dir))


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all downloaded records, for a portal that has no declared schema yet."""
    return downloads.infer_field_types(inputs.downloads(spark, data_dir))


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the history and raw tables match for each request in the months that both cover."""
    compare_cols = ["created_date", "closed_date", "complaint_type", "borough"]
    return versions.reconcile(
        inputs.history(spark, data_dir), inputs.requests(spark, data_dir), compare_cols
    )
