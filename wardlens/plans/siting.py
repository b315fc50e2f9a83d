"""Candidate site selection and unconstrained hub placement."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.median_hub import find_median_hubs
from wardlens.models.territories import place_hubs
from wardlens.operators import nearby, sites
from wardlens.operators.cleaning import normalize_case, filter_by_kind
from wardlens.plans.selections import clean_rows
from wardlens.settings import CityMap, Study
from wardlens.sources import inputs


def service_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary of each candidate site's service area as a closed ring of points."""
    return nearby.service_ring(_load_service_areas(spark, data_dir))


def site_demand_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical requests within each site's radius, by year and complaint type."""
    return sites.demand_by_year(
        normalize_case(inputs.history(spark, data_dir)),
        _load_service_areas(spark, data_dir),
    )


def nearest_site_workload(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Assign historical ``study.kind`` requests to the nearest site and return its workload and travel distances."""
    return sites.nearest_site_workload(
        _load_historical_demand(spark, data_dir, study),
        _load_service_areas(spark, data_dir),
    )


def site_overlap(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the overlap in historical demand for each pair of sites."""
    return sites.site_overlap(
        _load_historical_demand(spark, data_dir, study),
        _load_service_areas(spark, data_dir),
    )


def greedy_site_cover(
    spark: SparkSession, data_dir: str, study: Study = Study(), picks: int = 10
) -> DataFrame:
    """Rank sites to open by greedy maximum coverage: each pick adds the most uncovered historical demand."""
    return sites.greedy_cover(
        _load_historical_demand(spark, data_dir, study),
        _load_service_areas(spark, data_dir),
        picks,
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the study year's complaints that no candidate site covers, by ZIP code."""
    return sites.coverage_gaps(
        clean_rows(spark, data_dir, study), _load_service_areas(spark, data_dir)
    )


def batch_site_studies(
    spark: SparkSession, data_dir: str, cell_decimals: int = 3
) -> DataFrame:
    """Compute the hotspot and its nearby demand for each parameter set in the studies table."""
    input_dfs = (
        reader(spark, data_dir)
        for reader in (inputs.studies, inputs.requests, inputs.history)
    )
    return sites.run_site_studies(*input_dfs, cell_decimals)


def hub_median_location(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    city: CityMap = CityMap(),
) -> DataFrame:
    """Find the geometric median of each borough's historical ``study.kind`` requests."""
    return find_median_hubs(
        normalize_case(_load_historical_demand(spark, data_dir, study)), city
    )


def place_repair_hubs(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    city: CityMap = CityMap(),
    hubs: int = 8,
) -> DataFrame:
    """Cluster the city's historical demand into service territories, with a hub at the centre of each."""
    return place_hubs(_load_historical_demand(spark, data_dir, study), city, hubs)


def _load_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.service_areas(inputs.sites(spark, data_dir))


def _load_historical_demand(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    return filter_by_kind(inputs.history(spark, data_dir), study.kind)
