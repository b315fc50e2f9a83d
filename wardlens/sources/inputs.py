"""Input table readers. Each table is a Parquet file or folder named ``<name>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.files import read_parquet

REQUESTS = "service_requests"
HISTORY = "request_history"
UPDATES = "request_updates"
EXTRACTS = "request_extracts"
SITES = "candidate_sites"
STUDIES = "study_settings"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table of recent requests, covering every request type and all portal fields."""
    return read_parquet(spark, table_path(data_dir, REQUESTS))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the multi-year request archive, which has fewer columns than the raw table."""
    return read_parquet(spark, table_path(data_dir, HISTORY))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed. Each row is a full snapshot of one request."""
    return read_parquet(spark, table_path(data_dir, UPDATES))


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw portal extracts. Each row holds an entire CSV file and its HTTP status."""
    return read_parquet(spark, table_path(data_dir, EXTRACTS))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate repair hub sites."""
    return read_parquet(spark, table_path(data_dir, SITES))


def studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parameter sets for the site study."""
    return read_parquet(spark, table_path(data_dir, STUDIES))
