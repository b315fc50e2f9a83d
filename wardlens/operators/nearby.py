"""Demand around one site, and how it has changed over the years."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    nullif,
    radians,
    sequence,
    sin,
    struct,
    try_element_at,
)

from wardlens.errors import NotEnoughDataError
from wardlens.functions.geo import (
    MILES_PER_DEGREE,
    Point,
    distance_miles,
    in_bounding_box,
)
from wardlens.functions.times import year_label
from wardlens.operators.grid import LOCATION, located
from wardlens.workspace import materialize


def add_distance(requests: DataFrame, centre: Point) -> DataFrame:
    """Drop the requests without a point, and append the others' ``distance_miles`` from ``centre``."""
    return located(requests).withColumn(
        "distance_miles", distance_miles(*LOCATION, *centre)
    )


def within_radius(requests: DataFrame, centre: Point, miles: float = 1.0) -> DataFrame:
    """The requests at most ``miles`` from ``centre``, with their ``distance_miles``.

    A bounding box is tested first, so distant rows cost no trigonometry. It also reaches the scan, which can skip data
    where files are ordered by place and hold no NaN coordinates.
    """
    boxed = located(requests).filter(in_bounding_box(*LOCATION, Point(*centre), miles))
    return add_distance(boxed, centre).filter(col("distance_miles") <= miles)


def radius_counts_by_year(
    requests: DataFrame, centre: Point, miles: float = 1.0
) -> DataFrame:
    """``requests_in_radius`` per ``year`` and complaint type as stored."""
    return (
        within_radius(requests, centre, miles)
        .groupBy(F.year("created_date").alias("year"), "complaint_type")
        .agg(count("*").alias("requests_in_radius"))
        .withColumn("year", year_label("year"))
    )


def pivot_by_year(counts: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """``radius_counts_by_year`` as a matrix: a row per type and a column per year, with zeros in the gaps.

    Without ``years``, one job finds those that occur. An empty type joins the null one, since a CSV export of the
    matrix could not tell them apart.
    """
    labels = None if years is None else [f"{year:04d}" for year in years]
    dated = counts.filter(
        col("year").isNotNull() if labels is None else col("year").isin(labels)
    )
    by_type = dated.groupBy(nullif("complaint_type", lit("")).alias("complaint_type"))
    return by_type.pivot("year", labels).sum("requests_in_radius").fillna(0)


def year_order(matrix: DataFrame, year: int) -> list[Column]:
    """Most requests in ``year`` first, then by type; by type alone if the matrix lacks that year."""
    by_count = [desc(str(year))] if str(year) in matrix.columns else []
    return [*by_count, asc_nulls_last("complaint_type")]


def rank_by_year(matrix: DataFrame, year: int, n: int | None = None) -> DataFrame:
    """The matrix in ``year_order``, whole or its first ``n`` rows."""
    ranked = matrix.orderBy(*year_order(matrix, year))
    return ranked if n is None else ranked.limit(n)


def demand_matrix(
    requests: DataFrame, centre: Point, miles: float, sort_year: int
) -> DataFrame:
    """The ranked matrix of the requests around ``centre``, with a column for each year that occurs, from one scan."""
    return rank_by_year(
        pivot_by_year(materialize(radius_counts_by_year(requests, centre, miles))),
        sort_year,
    )


def require_year(matrix: DataFrame, year: int) -> DataFrame:
    """Return the matrix, or fail if nothing was counted in ``year``."""
    if str(year) not in matrix.columns:
        raise NotEnoughDataError(
            f"no nearby request was made in {year}, so types cannot be ranked by that year"
        )
    return matrix


def top_trends(matrix: DataFrame, year: int, k: int = 10) -> DataFrame:
    """The first ``k`` types in ``year_order``, each with its ``requests`` in every year of the matrix."""
    points = [
        struct(lit(label).alias("year"), col(label).alias("requests"))
        for label in matrix.columns[1:]
    ]
    series = array(*points).cast("array<struct<year: string, requests: long>>")
    return rank_by_year(matrix, year, k).select("complaint_type", inline(series))


def distance_bands(
    requests: DataFrame, centre: Point, band_miles: float = 0.25, bands: int = 12
) -> DataFrame:
    """Per type and ring around ``centre``: the requests in that ring, and those within its ``outer_miles``."""
    band = least(greatest(ceil(col("distance_miles") / band_miles), lit(1)), lit(bands))
    counts = (
        within_radius(requests, centre, band_miles * bands)
        .groupBy("complaint_type", band.alias("band"))
        .count()
    )
    by_type = counts.groupBy("complaint_type").agg(
        map_from_entries(collect_list(struct("band", "count"))).alias("counts")
    )
    in_band = coalesce(try_element_at("counts", col("band")), lit(0))
    return by_type.withColumn(
        "band", explode(sequence(lit(1), lit(bands).cast("long")))
    ).select(
        "complaint_type",
        (col("band") * band_miles).alias("outer_miles"),
        in_band.alias("requests_in_band"),
        F.sum(in_band)
        .over(Window.partitionBy("complaint_type").orderBy("band"))
        .alias("requests_within"),
    )


def service_ring(circles: DataFrame, vertices: int = 360) -> DataFrame:
    """Outline each circle (``centre_lat``, ``centre_lon``, ``radius_miles``) with points ``vertex``, ``lat``, ``lon``.

    A ring starts due east, runs anticlockwise and ends where it began. Other columns of ``circles`` are kept.
    """
    angle = col("vertex") * (2 * math.pi) / (vertices - 1)
    radius = col("radius_miles")
    lon_degree = cos(radians("centre_lat")) * MILES_PER_DEGREE
    return (
        circles.withColumn("vertex", explode(sequence(lit(0), lit(vertices - 1))))
        .withColumn("lat", col("centre_lat") + radius * sin(angle) / MILES_PER_DEGREE)
        .withColumn("lon", col("centre_lon") + radius * cos(angle) / lon_degree)
        .drop("centre_lat", "centre_lon", "radius_miles")
    )


def hotspot_ring(hotspot: DataFrame, miles: float) -> DataFrame:
    """The ``service_ring`` around a hotspot's mean point."""
    circle = hotspot.select("avg_lat", "avg_lon", lit(float(miles))).toDF(
        "centre_lat", "centre_lon", "radius_miles"
    )
    return service_ring(circle)
