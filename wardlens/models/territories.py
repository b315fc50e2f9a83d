"""Build service territories using weighted k-means on a planar projection of the city."""

import json
import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    from_json,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
)

from wardlens.functions.geo import Point
from wardlens.literals import create_arrow_df
from wardlens.models.seeding import select_best_initialization
from wardlens.operators.grid import LOCATION, count_locations, filter_to_city_bounds
from wardlens.settings import CityMap
from wardlens.workspace import materialize

_RESULT_SCHEMA = (
    "hub int, hub_lat double, hub_lon double, requests long, avg_miles double"
)


def place_hubs(
    requests: DataFrame, city: CityMap, num_hubs: int = 8, tolerance_miles: float = 0.01
) -> DataFrame:
    """Cluster the requests within the city bounds into territories, each with a hub at its centroid.

    Hubs are numbered from south to north, each with its ``requests`` count and their ``avg_miles`` to the hub. Each
    iteration is one aggregation over the distinct locations. Stops when no hub would move more than ``tolerance_miles``.
    """
    locations = materialize(count_locations(filter_to_city_bounds(requests, city)))
    centroids = _initialize_centroids(locations, city, num_hubs)
    territories: list[Row] = []
    while centroids:
        centroids = sorted(set(centroids))
        territories = _summarize_territories(locations, centroids, city)
        new_centroids = [Point(*territory.mean) for territory in territories]
        farthest = max(territory.farthest for territory in territories)
        if len(new_centroids) < num_hubs and farthest.miles > 0:
            new_centroids.append(Point(farthest.latitude, farthest.longitude))
        elif (
            len(new_centroids) == len(centroids)
            and _max_centroid_shift(centroids, new_centroids, city) <= tolerance_miles
        ):
            break
        centroids = new_centroids
    rows = [
        (row.hub + 1, *centroids[row.hub], row.requests, row.avg_miles)
        for row in territories
    ]
    return create_arrow_df(requests.sparkSession, rows, _RESULT_SCHEMA)


def _initialize_centroids(
    locations: DataFrame, city: CityMap, num_hubs: int
) -> list[Point]:
    """Return the centroids of the best k-means++ start. Only centroids are collected to the driver."""

    def assign_clusters(assignments: DataFrame) -> DataFrame:
        centroids = from_json(
            lit(json.dumps(_compute_centroids(assignments))),
            "array<array<array<double>>>",
        )
        distances = transform(
            "centres",
            lambda centroid: _planar_distance_miles(
                Point(centroid[0], centroid[1]), city
            ),
        )
        location_distances = locations.select(
            "*", posexplode(centroids).alias("start", "centres")
        ).withColumn("miles", distances)
        min_distance = array_min("miles")
        nearest = (array_position("miles", min_distance) - 1).alias("group")
        return location_distances.select(
            *locations.columns,
            "start",
            nearest,
            (min_distance * min_distance).alias("squared")
        )

    if locations.isEmpty():
        return []
    (centroids,) = _compute_centroids(
        select_best_initialization(
            locations, col("requests"), num_hubs, assign_clusters
        ).withColumn("start", lit(0))
    )
    return centroids


def _compute_centroids(assignments: DataFrame) -> list[list[Point]]:
    """Return the centroid of each ``group`` for each ``start``."""
    rows = sorted(
        assignments.groupBy("start", "group")
        .agg(*map(_mean_coordinate, LOCATION))
        .collect()
    )
    return [
        [Point(*row[2:]) for row in start_rows]
        for _, start_rows in groupby(rows, lambda row: row.start)
    ]


def _mean_coordinate(name: str) -> Column:
    """Return the weighted mean, or the exact coordinate for a single location to avoid floating-point error."""
    return when(count("*") == 1, F.min(name)).otherwise(_weighted_mean(name))


def _summarize_territories(
    locations: DataFrame, centroids: list[Point], city: CityMap
) -> list[Row]:
    """Assign locations to their nearest centroid and return one summary row per non-empty cluster."""
    distances = col("distances")
    return sorted(
        locations.withColumn(
            "distances",
            array(*[_planar_distance_miles(centroid, city) for centroid in centroids]),
        )
        .withColumn("miles", array_min(distances))
        .groupBy((array_position(distances, col("miles")) - 1).alias("hub"))
        .agg(
            F.sum("requests").alias("requests"),
            _weighted_mean("miles").alias("avg_miles"),
            struct(*map(_weighted_mean, LOCATION)).alias("mean"),
            F.max(struct("miles", *LOCATION)).alias("farthest"),
        )
        .collect()
    )


def _weighted_mean(value: Column | str) -> Column:
    value = col(value) if isinstance(value, str) else value
    return F.sum(value * col("requests")) / F.sum("requests")


def _planar_distance_miles(centroid: Point, city: CityMap) -> Column:
    north_miles = (col("latitude") - centroid.lat) * city.miles_per_lat_degree
    east_miles = (col("longitude") - centroid.lon) * city.miles_per_lon_degree
    return sqrt(north_miles * north_miles + east_miles * east_miles)


def _max_centroid_shift(
    old_centroids: list[Point], new_centroids: list[Point], city: CityMap
) -> float:
    return max(
        math.hypot(
            (new.lat - old.lat) * city.miles_per_lat_degree,
            (new.lon - old.lon) * city.miles_per_lon_degree,
        )
        for old, new in zip(old_centroids, new_centroids)
    )
