"""Market analysis jobs: sales leads, cross-selling, market sizing and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.segments import build_demand_segments
from wardlens.operators import buildings, bundles, sketches, timelines
from wardlens.operators.cleaning import normalize_case
from wardlens.plans.selections import clean_rows
from wardlens.settings import Study
from wardlens.sources import inputs


def top_lots_by_borough(
    spark: SparkSession, data_dir: str, study: Study = Study(), k: int = 20
) -> DataFrame:
    """Return sales leads: each borough's top ``k`` buildings by complaints in the study year, with cumulative share."""
    return buildings.top_lots(normalize_case(clean_rows(spark, data_dir, study)), k)


def cross_sell_types(
    spark: SparkSession, data_dir: str, study: Study = Study(), within_hours: int = 168
) -> DataFrame:
    """Measure how often other complaint types co-occur with the study's type in a building within ``within_hours``."""
    return timelines.cross_sell_types(
        normalize_case(inputs.history(spark, data_dir)), study.kind, within_hours
    )


def service_bundles(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find frequent itemsets of up to three types that co-occur with the study's type in the same building and year."""
    bundles_df = bundles.service_bundles(
        normalize_case(inputs.history(spark, data_dir)), study.kind
    )
    return bundles_df.withColumnRenamed("with_kind", f"with_{study.kind.lower()}")


def approx_distinct_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market size as the distinct building count for each complaint type, per year and overall."""
    return sketches.approx_distinct_lots(
        normalize_case(inputs.history(spark, data_dir))
    )


def approx_busiest_cells(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find heavy hitters: (grid cell, complaint type) pairs that each account for at least 0.1% of the archive."""
    return sketches.approx_busiest_cells(
        normalize_case(inputs.history(spark, data_dir)), decimals=study.cell_decimals
    )


def zip_demand_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster ZIP codes into segments with similar complaint type distributions."""
    return build_demand_segments(
        normalize_case(inputs.history(spark, data_dir)), segments
    )
