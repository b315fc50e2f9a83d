"""Joining points to circles and to their nearest site, as equi-joins on tiles of space.

Tiles are cubes in earth-centred coordinates, so the same code is right at the poles and across the date line. A
tile of level ``n`` is ``2 ** n`` miles wide. Tiles only propose pairs; the great-circle distance decides.

Points have the columns ``latitude`` and ``longitude``; circles have ``centre_lat``, ``centre_lon`` and
``radius_miles``. All coordinates must be finite.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sin,
    sqrt,
    struct,
)

from wardlens.functions.geo import (
    EARTH_RADIUS_MILES,
    TOLERANCE_MILES,
    to_cartesian,
    distance_miles,
)
from wardlens.operators.grid import LOCATION
from wardlens.operators.joins import lookup_join, estimate_row_bytes
from wardlens.workspace import materialize

CENTRE_COLS = ["centre_lat", "centre_lon"]

# At the finest level, a tile's three indexes and its level still pack into one 64-bit key.
_FINEST_LEVEL = -5
_INDEX_SPAN = 2**19

# A circle is tiled at a level at least as wide as its radius, and so touches at most four tiles along each axis.
_MAX_TILES_PER_CIRCLE = 4**3

# Nearest sites are worked out per patch of an eighth of a mile. One tile of the last level holds the whole earth.
_PATCH_LEVEL = -3
_SEARCH_LEVELS = range(_PATCH_LEVEL, 14, 2)

_POINT_AXES = ["_x", "_y", "_z"]
_CENTRE_AXES = ["_centre_x", "_centre_y", "_centre_z"]


def as_circles(points: DataFrame, radius_miles: Column | float) -> DataFrame:
    """Draw a circle around each point; other columns are kept."""
    return points.withColumnsRenamed(dict(zip(LOCATION, CENTRE_COLS))).withColumn(
        "radius_miles", lit(radius_miles)
    )


def radius_join(points: DataFrame, circles: DataFrame) -> DataFrame:
    """One row per point and circle that holds it, edge included, with both sides' columns and ``distance_miles``.

    Each circle is tiled at the level that suits its own radius, so one huge circle does not coarsen the others. One
    job finds those levels and measures the circles, which are broadcast only if they are small.
    """
    arc = least(greatest("radius_miles", lit(0.0)), lit(math.pi * EARTH_RADIUS_MILES))
    chord = sin(arc / (2 * EARTH_RADIUS_MILES)) * (2 * EARTH_RADIUS_MILES)
    level = ceil(log2(greatest(chord, lit(2.0**_FINEST_LEVEL))))
    sized = circles.withColumns(
        {
            "_chord": chord,
            "_level": level,
            **dict(zip(_CENTRE_AXES, to_cartesian(*CENTRE_COLS))),
        }
    )
    bytes_by_level = dict(
        sized.groupBy("_level").agg(F.sum(estimate_row_bytes(sized))).collect()
    )

    outer = col("_chord") + TOLERANCE_MILES
    inner = col("_chord") - TOLERANCE_MILES
    indexes = [f"{axis}_index" for axis in _CENTRE_AXES]
    for axis, index in zip(_CENTRE_AXES, indexes):
        span = sequence(_tile_index(col(axis) - outer), _tile_index(col(axis) + outer))
        sized = sized.withColumn(index, explode(span))
    tiled = sized.withColumn(
        "_tile", _tile_key([col(index) for index in indexes])
    ).drop("_level", *indexes)

    bound = sum(bytes_by_level.values()) * _MAX_TILES_PER_CIRCLE
    pairs = lookup_join(
        _explode_tile_levels(points, sorted(bytes_by_level)),
        tiled,
        ["_tile"],
        lookup_bytes=bound,
    )
    offsets = [
        col(axis) - col(centre) for axis, centre in zip(_POINT_AXES, _CENTRE_AXES)
    ]
    straight = sqrt(sum(offset * offset for offset in offsets))
    distance = distance_miles(*LOCATION, *CENTRE_COLS)
    # The straight line settles all but the pairs on the very edge, without trigonometry.
    inside = (straight <= outer) & (
        (straight < inner) | (distance <= col("radius_miles"))
    )
    return pairs.filter(inside).select(
        *points.columns, *circles.columns, distance.alias("distance_miles")
    )


def nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Append to each distinct point its nearest ``site_id``, however far, and ``distance_miles``.

    ``sites`` has ``site_id``, ``centre_lat`` and ``centre_lon``; ties go to the lowest id. A point is compared only
    with the few sites that can be nearest somewhere in its patch. ``points`` is read twice.
    """
    in_patches = _explode_tile_levels(points, [_PATCH_LEVEL]).withColumnRenamed(
        "_tile", "patch"
    )
    patches = (
        in_patches.groupBy("patch")
        .agg(F.min(struct(*LOCATION)).alias("anchor"))
        .select("patch", "anchor.*")
    )
    places = sites.groupBy(
        *[col(centre).alias(name) for centre, name in zip(CENTRE_COLS, LOCATION)]
    )
    contenders = _find_candidate_sites(
        patches, places.agg(F.min("site_id").alias("site_id"))
    )
    choice = struct(
        distance_miles(*LOCATION, *CENTRE_COLS).alias("distance_miles"), "site_id"
    )
    return (
        lookup_join(in_patches, contenders, ["patch"])
        .groupBy(*points.columns)
        .agg(F.min(choice).alias("choice"))
        .select(*points.columns, "choice.site_id", "choice.distance_miles")
    )


def _find_candidate_sites(patches: DataFrame, places: DataFrame) -> DataFrame:
    """Per patch, the sites that may be nearest to one of its points.

    Any site in a tile around the patch's anchor bounds the distance to the nearest one. By the triangle inequality, a
    site that is two patch diagonals farther from the anchor than another site is nearest nowhere in the patch.
    """
    margin = 2 * math.sqrt(3) * 2.0**_PATCH_LEVEL + TOLERANCE_MILES
    witnesses = (
        _explode_tile_levels(places, _SEARCH_LEVELS)
        .groupBy("_tile")
        .agg(F.min(struct(*LOCATION)).alias("witness"))
    )
    bounded = (
        lookup_join(_explode_tile_levels(patches, _SEARCH_LEVELS), witnesses, ["_tile"])
        .groupBy("patch", *LOCATION)
        .agg(
            F.min(
                distance_miles(*LOCATION, "witness.latitude", "witness.longitude")
            ).alias("bound")
        )
    )
    near = radius_join(places, materialize(as_circles(bounded, col("bound") + margin)))
    excess = col("distance_miles") - F.min("distance_miles").over(
        Window.partitionBy("patch")
    )
    kept = near.withColumn("excess", excess).filter(col("excess") <= margin)
    return materialize(
        kept.select("patch", "site_id", *LOCATION).toDF(
            "patch", "site_id", *CENTRE_COLS
        )
    )


def _explode_tile_levels(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Repeat each point once per level, with its earth-centred position and its ``_tile`` at that level."""
    return (
        points.withColumns(dict(zip(_POINT_AXES, to_cartesian(*LOCATION))))
        .withColumn("_level", explode(lit(list(levels)).cast("array<long>")))
        .withColumn(
            "_tile", _tile_key([_tile_index(col(axis)) for axis in _POINT_AXES])
        )
        .drop("_level")
    )


def _tile_index(position: Column) -> Column:
    finest = floor((position + EARTH_RADIUS_MILES) * 2.0**-_FINEST_LEVEL)
    return call_function(
        "shiftright", finest, (col("_level") - _FINEST_LEVEL).cast("int")
    )


def _tile_key(indexes: Sequence[Column]) -> Column:
    key = col("_level")
    for index in indexes:
        key = key * _INDEX_SPAN + index
    return key
