"""Historical demand trends across all complaint types."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.labels import service_trends
from wardlens.operators import trends
from wardlens.operators.cleaning import normalize_case
from wardlens.sources import inputs


def type_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint type's yearly volume, year-over-year growth and rank."""
    return trends.type_growth_by_year(normalize_case(inputs.history(spark, data_dir)))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request volume and time to close by year, quarter and month, per borough and city-wide."""
    return trends.volume_rollup(normalize_case(inputs.history(spark, data_dir)))


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a complaint type's volume spikes above its trailing four-week baseline."""
    return trends.daily_spikes(normalize_case(inputs.history(spark, data_dir)))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each type's monthly demand into trend and seasonality, to find seasonally complementary services."""
    return trends.seasonal_decomposition(
        normalize_case(inputs.history(spark, data_dir))
    )


def harmonize_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map renamed complaint types and spelling variants to canonical services, each with a continuous yearly trend."""
    return service_trends(inputs.history(spark, data_dir))
