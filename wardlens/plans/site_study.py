"""Headquarters site selection and analysis of nearby demand.

The site is the centroid of the points in the densest grid cell. Only its coordinates are collected to the driver;
used as literals, they give the history scan a bounding-box filter and avoid a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from wardlens.errors import NotEnoughDataError
from wardlens.functions.geo import Point
from wardlens.literals import create_arrow_df
from wardlens.operators import cleaning, grid, nearby
from wardlens.operators.ranking import with_global_rank
from wardlens.plans.selections import geo_points
from wardlens.session import run_concurrently
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.files import write_wide_csv
from wardlens.sources.published import Output, publish_csv, publish_parquet
from wardlens.workspace import materialize, resolve_output_folder

ARCHIVE_YEARS = range(2010, 2024)

_HOTSPOT = "lat_bin double, lon_bin double, complaints_in_bin long, avg_lat double, avg_lon double"


def hotspot(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Return the borough's densest grid cell, with the centroid of its points as the proposed headquarters."""
    return create_arrow_df(
        spark, [_find_densest_cell(geo_points(spark, data_dir, study), study)], _HOTSPOT
    )


def density_grid(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the borough's complaints per grid cell, zero-filling between occupied cells."""
    return grid.density_grid(
        materialize(
            grid.grid_counts(geo_points(spark, data_dir, study), study.cell_decimals)
        )
    )


def hotspot_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Publish the heatmap layers: ``heatmap``, ``heatmap_matrix``, ``hotspot`` and ``ring``.

    Return the published grid with the site coordinates added to every row.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    points_df = materialize(geo_points(spark, data_dir, study))
    densest_cell = _find_densest_cell(points_df, study)
    site_df = create_arrow_df(spark, [densest_cell], _HOTSPOT)

    def publish_grid() -> DataFrame:
        grid_df = grid.density_grid(
            materialize(grid.grid_counts(points_df, study.cell_decimals))
        )
        published_df = publish_parquet(
            grid_df.withColumnRenamed("requests", "complaints"), f"{out_dir}/heatmap"
        )
        matrix = grid.density_matrix(
            published_df.withColumnRenamed("complaints", "requests")
        )
        Output(spark, f"{out_dir}/heatmap_matrix").publish(
            lambda folder: write_wide_csv(*matrix, folder)
        )
        return published_df

    heatmap_df, *_ = run_concurrently(
        spark,
        publish_grid,
        lambda: publish_parquet(site_df, f"{out_dir}/hotspot"),
        lambda: publish_parquet(
            nearby.hotspot_ring(site_df, study.radius_miles), f"{out_dir}/ring"
        ),
    )
    return heatmap_df.withColumns(
        {"site_lat": lit(densest_cell.avg_lat), "site_lon": lit(densest_cell.avg_lon)}
    )


def add_distance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return all geocoded historical requests with their distance from the headquarters."""
    return nearby.add_distance(
        inputs.history(spark, data_dir), _locate_site(spark, data_dir, study)
    )


def within_radius(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return historical requests within the headquarters' service radius, with their distances."""
    nearby_df = nearby.within_radius(
        inputs.history(spark, data_dir),
        _locate_site(spark, data_dir, study),
        study.radius_miles,
    )
    return nearby_df.select(
        "unique_key", "created_date", "complaint_type", "distance_miles"
    )


def radius_counts_by_year(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count historical requests in the service area, grouped and sorted by year and complaint type."""
    return _count_nearby_requests(spark, data_dir, study).orderBy(
        asc_nulls_last("year"), asc_nulls_last("complaint_type")
    )


def distance_bands(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    band_miles: float = 0.25,
    bands: int = 12,
) -> DataFrame:
    """Count requests by complaint type and distance band from the site, with cumulative totals."""
    history_df = cleaning.normalize_case(inputs.history(spark, data_dir))
    return nearby.distance_bands(
        history_df, _locate_site(spark, data_dir, study), band_miles, bands
    )


def pivot_by_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    years: Sequence[int] = ARCHIVE_YEARS,
) -> DataFrame:
    """Pivot nearby demand into a ranked matrix with fixed ``y<year>`` columns, also exported as ``ranked_matrix``."""
    matrix_df = nearby.pivot_by_year(
        _count_nearby_requests(spark, data_dir, study), years
    )
    ranked_df = with_global_rank(
        matrix_df, nearby.year_order(matrix_df, study.sort_year)
    )
    publish_csv(
        ranked_df.drop("place"),
        f"{resolve_output_folder(spark, out_dir)}/ranked_matrix",
    )
    return ranked_df.withColumnsRenamed(
        {year: f"y{year}" for year in matrix_df.columns[1:]}
    )


def rank_by_year(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Pivot nearby demand into one column per year in the data, ordered by demand in ``study.sort_year``."""
    site = _locate_site(spark, data_dir, study)
    return nearby.demand_matrix(
        inputs.history(spark, data_dir), site, study.radius_miles, study.sort_year
    )


def export_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the full ``rank_by_year`` result as the CSV output ``matrix`` and read it back."""
    return publish_csv(
        rank_by_year(spark, data_dir, study),
        f"{resolve_output_folder(spark, out_dir)}/matrix",
    )


def top_trends(
    spark: SparkSession, data_dir: str, study: Study = Study(), k: int = 10
) -> DataFrame:
    """Return yearly counts for the top ``k`` complaint types by nearby demand in ``study.sort_year``."""
    matrix_df = nearby.require_year(
        rank_by_year(spark, data_dir, study), study.sort_year
    )
    return nearby.top_trends(matrix_df, study.sort_year, k)


def nearby_demand_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    k: int = 10,
) -> DataFrame:
    """Export the type-by-year ``matrix`` of nearby demand and derive the top ``k`` types' trends from that export."""
    matrix_df = nearby.require_year(
        export_matrix(spark, data_dir, out_dir, study), study.sort_year
    )
    return nearby.top_trends(matrix_df, study.sort_year, k)


def _find_densest_cell(points_df: DataFrame, study: Study) -> Row:
    densest_cell = grid.hotspot(points_df, study.cell_decimals).first()
    if densest_cell is None:
        raise NotEnoughDataError(
            f"no site: there are no located '{study.kind}' requests in {study.area} in {study.year}"
        )
    return densest_cell


def _locate_site(spark: SparkSession, data_dir: str, study: Study) -> Point:
    densest_cell = _find_densest_cell(geo_points(spark, data_dir, study), study)
    return Point(densest_cell.avg_lat, densest_cell.avg_lon)


def _count_nearby_requests(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    site = _locate_site(spark, data_dir, study)
    return nearby.radius_counts_by_year(
        inputs.history(spark, data_dir), site, study.radius_miles
    )
