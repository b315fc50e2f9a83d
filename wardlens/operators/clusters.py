"""Spatial clustering of requests: connected regions of dense grid cells, and DBSCAN over points."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl2,
    sqrt,
    struct,
)

from wardlens.functions.geo import (
    EARTH_RADIUS_MILES,
    TOLERANCE_MILES,
    to_cartesian,
    distance_miles,
)
from wardlens.operators.components import with_component
from wardlens.operators.grid import (
    CELL_COLS,
    LOCATION,
    cell_summaries,
    count_locations,
    explode_neighbours,
    with_row_and_column,
)
from wardlens.operators.joins import lookup_join
from wardlens.operators.proximity import CENTRE_COLS, as_circles, radius_join
from wardlens.operators.ranking import global_aggregate
from wardlens.workspace import materialize

# Maximum number of point pairs for a brute-force comparison of two boxes. Larger box pairs are subdivided first.
MAX_DIRECT_PAIRS = 10_000

# Maximum subdivision depth. Boxes are micrometres wide by then, so further splits would not separate any points.
_MAX_HALVINGS = 24

_AXES = ["x", "y", "z"]


def hotspot_regions(requests: DataFrame, decimals: int = 3) -> DataFrame:
    """Merge adjacent cells (including diagonals) with at least the average request count into regions.

    Each region is identified by its minimum cell and has ``cells`` and ``requests`` counts and a request centroid.
    """
    count = col("complaints_in_bin")
    summaries = with_row_and_column(
        cell_summaries(requests, decimals=decimals), decimals
    )
    cells = materialize(summaries.withColumn("node", monotonically_increasing_id()))
    dense_cells = cells.filter(count >= global_aggregate(cells, avg(count)))
    neighbours = dense_cells.select("row", "column", "node").toDF(
        "near_row", "near_column", "b"
    )
    edges = (
        explode_neighbours(dense_cells)
        .join(neighbours, ["near_row", "near_column"])
        .filter("node < b")
    )
    return (
        with_component(dense_cells, edges.select(col("node").alias("a"), "b"))
        .groupBy("component")
        .agg(
            F.min(struct(*CELL_COLS)).alias("name"),
            F.count("*").alias("cells"),
            F.sum(count).alias("requests"),
            *[
                (F.sum(col(name) * count) / F.sum(count)).alias(name)
                for name in ("avg_lat", "avg_lon")
            ],
        )
        .select("name.*", "cells", "requests", "avg_lat", "avg_lon")
    )


def density_clusters(
    requests: DataFrame, miles: float = 0.1, min_requests: int = 5
) -> DataFrame:
    """Run exact DBSCAN and return each distinct point with its ``complaints`` count, ``role`` and cluster label.

    A point is ``core`` if at least ``min_requests`` requests are within ``miles`` of it, ``border`` if a core point
    is within that radius, and ``noise`` otherwise. A cluster is labelled with its minimum core point, ordered by
    latitude then longitude. A border point in range of several clusters gets the smallest label.

    Enumerating all neighbours would be quadratic in dense areas. Instead, space is partitioned into cubes small
    enough that all points in a cube are neighbours (Gan and Tao, 2015). If a cube has enough requests, all its points
    are core, so only the few points in sparse cubes need a neighbour count. Clusters are the connected components of
    the cube graph.
    """
    cube_size = (
        2
        * EARTH_RADIUS_MILES
        * math.sin(miles / (2 * EARTH_RADIUS_MILES))
        / math.sqrt(3)
        * (1 - 1e-6)
    )
    binned_points = (
        count_locations(requests)
        .withColumns(
            {
                axis: position / cube_size
                for axis, position in zip(_AXES, to_cartesian(*LOCATION))
            }
        )
        .withColumn("cube", _box_key(0))
    )
    points = materialize(binned_points)
    non_core_points = _find_non_core_points(points, miles, min_requests)
    core_points = materialize(points.join(non_core_points, LOCATION, "left_anti"))

    cubes = materialize(
        _summarize_boxes(core_points, 0).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    components = materialize(
        with_component(cubes, _find_cube_edges(cubes, core_points, miles, cube_size))
    )
    labels = components.groupBy("component").agg(
        F.min("summary.lowest").alias("cluster")
    )
    cube_labels = lookup_join(components, labels, ["component"]).select(
        col("summary.box").alias("cube"), "cluster"
    )
    clustered = lookup_join(core_points, materialize(cube_labels), ["cube"]).select(
        *LOCATION, "requests", "cluster"
    )

    border_points = (
        radius_join(clustered, as_circles(non_core_points.select(*LOCATION), miles))
        .groupBy(*CENTRE_COLS)
        .agg(F.min("cluster"))
        .toDF(*LOCATION, "cluster")
    )
    border_and_noise = non_core_points.join(border_points, LOCATION, "left").withColumn(
        "role", nvl2("cluster", lit("border"), lit("noise"))
    )
    return border_and_noise.unionByName(
        clustered.withColumn("role", lit("core"))
    ).select(
        *LOCATION,
        col("requests").alias("complaints"),
        "role",
        col("cluster.latitude").alias("cluster_lat"),
        col("cluster.longitude").alias("cluster_lon"),
    )


def _find_non_core_points(
    points: DataFrame, miles: float, min_requests: int
) -> DataFrame:
    """Return the non-core points. Each cube has fewer than ``min_requests`` candidates, so the join is linear."""
    sparse_cubes = (
        points.groupBy("cube")
        .agg(F.sum("requests").alias("held"))
        .filter(col("held") < min_requests)
    )
    candidates = materialize(
        lookup_join(points, sparse_cubes.select("cube"), ["cube"], "left_semi")
    )
    circles = as_circles(
        candidates.select(*LOCATION, col("requests").alias("own")), miles
    )
    return materialize(
        radius_join(points.select(*LOCATION, "requests"), circles)
        .groupBy(*CENTRE_COLS, "own")
        .agg(F.sum("requests").alias("near"))
        .filter(col("near") < min_requests)
        .drop("near")
        .toDF(*LOCATION, "requests")
    )


def _find_cube_edges(
    cubes: DataFrame, core_points: DataFrame, miles: float, cube_size: float
) -> DataFrame:
    """Return edges (``a``, ``b``) between cubes that have a pair of core points at most ``miles`` apart.

    Most cube pairs are resolved by the distance between their minimum points or their bounding boxes. The remaining
    pairs are compared point by point if small enough, and otherwise subdivided and checked again.
    """
    min_points = cubes.select("summary.lowest.*", "node", "summary")
    candidate_pairs = radius_join(
        min_points.toDF(*LOCATION, "a", "one"),
        as_circles(min_points.toDF(*LOCATION, "b", "other"), 3 * miles),
    )
    pairs = candidate_pairs.filter("a < b").select("a", "b", "one", "other")
    in_range = (
        distance_miles(
            *[f"{box}.lowest.{name}" for box in ("one", "other") for name in LOCATION]
        )
        <= miles
    )
    edges = None
    for depth in range(_MAX_HALVINGS + 1):
        pairs = materialize(
            pairs.filter(
                _bounding_box_distance() * cube_size <= miles + TOLERANCE_MILES
            )
        )
        connected_pairs = pairs.filter(in_range).select("a", "b").distinct()
        unresolved_pairs = pairs.join(connected_pairs, ["a", "b"], "left_anti")
        num_comparisons = col("one.points").cast("double") * col("other.points")
        is_leaf = (num_comparisons <= MAX_DIRECT_PAIRS) | lit(depth == _MAX_HALVINGS)
        new_edges = connected_pairs.union(
            _compare_points(unresolved_pairs.filter(is_leaf), core_points, depth, miles)
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        large_pairs = unresolved_pairs.filter(~is_leaf)
        if large_pairs.isEmpty():
            break
        pairs, core_points = _subdivide_box_pairs(large_pairs, core_points, depth)
    return edges


def _compare_points(
    pairs: DataFrame, points: DataFrame, depth: int, miles: float
) -> DataFrame:
    boxes = pairs.select(
        "a", "b", col("one.box").alias("one_box"), col("other.box").alias("other_box")
    )
    box_points = points.select(_box_key(depth), *LOCATION)
    return (
        boxes.join(box_points.toDF("one_box", *LOCATION), "one_box")
        .join(box_points.toDF("other_box", *CENTRE_COLS), "other_box")
        .filter(distance_miles(*LOCATION, *CENTRE_COLS) <= miles)
        .select("a", "b")
        .distinct()
    )


def _subdivide_box_pairs(
    pairs: DataFrame, points: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Split the paired boxes and return the pairs of non-empty octants, along with the core points they contain."""
    boxes = pairs.select(
        "a", "b", col("one.box").alias("one_box"), col("other.box").alias("other_box")
    )
    parents = boxes.select(
        explode(array("one_box", "other_box")).alias("parent")
    ).distinct()
    points = materialize(
        lookup_join(
            points.withColumn("parent", _box_key(depth)),
            parents,
            ["parent"],
            "left_semi",
        )
    )
    octants = _summarize_boxes(points, depth + 1, "parent")
    joined = boxes.join(octants.toDF("one_box", "one"), "one_box").join(
        octants.toDF("other_box", "other"), "other_box"
    )
    return joined.select("a", "b", "one", "other"), points


def _box_key(depth: int) -> Column:
    """Return the key of the box containing a point after its cube is halved ``depth`` times along each axis."""
    return struct(*[floor(col(axis) * 2**depth).alias(axis) for axis in _AXES])


def _summarize_boxes(points: DataFrame, depth: int, *group_cols: str) -> DataFrame:
    """Aggregate each box into a ``summary`` struct with its point count, minimum point and bounding box."""
    agg_exprs = [F.count("*").alias("points"), F.min(struct(*LOCATION)).alias("lowest")]
    for axis in _AXES:
        agg_exprs += [
            F.min(axis).alias(f"min_{axis}"),
            F.max(axis).alias(f"max_{axis}"),
        ]
    boxes = points.groupBy(*group_cols, _box_key(depth).alias("box")).agg(*agg_exprs)
    return boxes.select(
        *group_cols, struct(*boxes.columns[len(group_cols) :]).alias("summary")
    )


def _bounding_box_distance() -> Column:
    """Return the minimum distance between the bounding boxes of ``one`` and ``other``, in cube widths."""
    left, right = col("one"), col("other")
    gaps = [
        greatest(
            left[f"min_{axis}"] - right[f"max_{axis}"],
            right[f"min_{axis}"] - left[f"max_{axis}"],
            lit(0.0),
        )
        for axis in _AXES
    ]
    return sqrt(sum(gap * gap for gap in gaps))
