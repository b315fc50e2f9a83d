"""Citywide spatial analysis of demand: grid counts, hotspots, clusters and coverage."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import clusters, grid, reach
from wardlens.operators.cleaning import normalize_case, filter_by_kind
from wardlens.plans.selections import clean_rows
from wardlens.settings import Study
from wardlens.sources import inputs


def grid_counts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count all archived requests per non-empty grid cell."""
    return grid.grid_counts(inputs.history(spark, data_dir), study.cell_decimals)


def hotspots_by_area_and_type(
    spark: SparkSession, data_dir: str, study: Study = Study(), k: int = 3
) -> DataFrame:
    """Return the top ``k`` grid cells by request count for each borough and complaint type in the archive."""
    history_df = normalize_case(inputs.history(spark, data_dir))
    return grid.hotspots_per_group(
        history_df, ["borough", "complaint_type"], study.cell_decimals, k
    )


def hotspot_drift(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each borough's yearly hotspot for the study's complaint type and its distance from the previous one."""
    return grid.hotspot_drift(
        normalize_case(filter_by_kind(inputs.history(spark, data_dir), study.kind)),
        study.cell_decimals,
    )


def hotspot_significance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each grid cell's Getis-Ord Gi* z-score to distinguish significant hotspots from noise."""
    return grid.hotspot_significance(
        filter_by_kind(inputs.history(spark, data_dir), study.kind), study.cell_decimals
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Group the archive's adjacent dense grid cells into connected regions."""
    return clusters.hotspot_regions(
        inputs.history(spark, data_dir), study.cell_decimals
    )


def density_clusters(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    miles: float = 0.1,
    min_requests: int = 5,
) -> DataFrame:
    """Cluster the study year's complaint locations with DBSCAN on geographic distance, labelling outliers as noise."""
    return clusters.density_clusters(
        clean_rows(spark, data_dir, study), miles, min_requests
    )


def best_covering_cells(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Rank each non-empty grid cell by the study year's complaint count within the service radius of its centre."""
    return reach.best_covering_cells(
        clean_rows(spark, data_dir, study), study.radius_miles, study.cell_decimals
    )
