"""Count the requests within a radius of each occupied grid cell using a sweep line.

A point-to-cell join would produce nearly a thousand pairs per point at a one-mile radius. Within a grid row, however,
the cell centres in range of a point form a contiguous interval. Each point therefore emits deltas only at the start
and end of its interval in each row, and a cumulative sum along the row gives every cell's exact count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    cos,
    degrees,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sqrt,
    struct,
    when,
)

from wardlens.functions.geo import (
    EARTH_RADIUS_MILES,
    cell_centre,
    cell_index,
    haversine,
)
from wardlens.operators.grid import CELL_COLS, LOCATION, count_locations
from wardlens.operators.ranking import with_global_rank
from wardlens.workspace import materialize


def best_covering_cells(
    requests: DataFrame, radius_miles: float = 1.0, decimals: int = 3
) -> DataFrame:
    """Rank occupied cells by the ``complaints_in_reach`` of their centres, with each cell's own count and ``place``."""
    locations = materialize(count_locations(requests))
    bins = [
        cell_centre(coordinate, decimals).alias(name)
        for coordinate, name in zip(LOCATION, CELL_COLS)
    ]
    row_index, col_index = (
        cell_index(coordinate, decimals).cast("long")
        for coordinate in _normalize_coordinates(*CELL_COLS)
    )
    cells = (
        locations.groupBy(*bins)
        .agg(F.sum("requests").alias("complaints_in_bin"))
        .withColumns({"row": row_index, "column": pmod(col_index, 360 * 10**decimals)})
    )
    running_total = coalesce(
        F.sum("change").over(Window.partitionBy("row").orderBy("column")), lit(0)
    )
    cell_coverage = (
        cells.unionByName(
            _compute_coverage_deltas(locations, radius_miles, decimals),
            allowMissingColumns=True,
        )
        .select(
            *CELL_COLS, "complaints_in_bin", running_total.alias("complaints_in_reach")
        )
        .filter(col("complaints_in_bin").isNotNull())
    )
    return with_global_rank(
        cell_coverage, [desc("complaints_in_reach"), *CELL_COLS], "long"
    )


def _compute_coverage_deltas(
    locations: DataFrame, radius_miles: float, decimals: int
) -> DataFrame:
    """Compute the ``change`` in covered requests at each grid ``row`` and ``column``, sweeping west to east."""
    scale = 10**decimals
    cells_per_row = 360 * scale
    radius_degrees = min(math.degrees(radius_miles / EARTH_RADIUS_MILES), 180.0)
    lat = col("lat")
    lon = col("lon")
    row_lat = col("row") / scale

    row_indexes = sequence(
        floor(greatest(lat - radius_degrees, lit(-90.0)) * scale),
        ceil(least(lat + radius_degrees, lit(90.0)) * scale),
    )
    # Solve the haversine formula for the difference in longitude.
    lon_term = haversine(lit(radius_degrees)) - haversine(lat - row_lat)
    sin_half_dlon = sqrt(
        least(lon_term / (cos(radians(lat)) * cos(radians(row_lat))), lit(1.0))
    )
    half_width = degrees(2 * asin(sin_half_dlon))
    first_index = ceil((lon - half_width) * scale)
    last_index = floor((lon + half_width) * scale)
    intervals = (
        locations.withColumns(
            dict(zip(("lat", "lon"), _normalize_coordinates(*LOCATION)))
        )
        .withColumn("row", explode(row_indexes))
        .filter(lon_term >= 0)
        .withColumn("start", pmod(first_index, cells_per_row))
        .withColumn(
            "stop",
            col("start") + least(last_index - first_index + 1, lit(cells_per_row)),
        )
    )

    def make_delta(col_index: Column, sign: int) -> Column:
        return struct(
            col_index.cast("long").alias("column"),
            (col("requests") * sign).alias("change"),
        )

    start, stop = col("start"), col("stop")
    deltas = when(
        stop <= cells_per_row, array(make_delta(start, 1), make_delta(stop, -1))
    ).otherwise(
        array(
            make_delta(start, 1),
            make_delta(lit(0), 1),
            make_delta(stop - cells_per_row, -1),
        )
    )
    return (
        intervals.select("row", inline(deltas))
        .groupBy("row", "column")
        .agg(F.sum("change").alias("change"))
    )


def _normalize_coordinates(lat_col: str, lon_col: str) -> list[Column]:
    """Return equivalent coordinates with latitude in [-90, 90], shifting longitude by 180 when crossing a pole."""
    lat, lon = col(lat_col), col(lon_col) % 360
    wrapped_lat = when(F.abs(lat) <= 90, lat).otherwise(pmod(lat + 90, 360.0) - 90)
    over_pole = wrapped_lat > 90
    return [
        when(over_pole, 180 - wrapped_lat).otherwise(wrapped_lat),
        when(over_pole, lon + 180).otherwise(lon),
    ]
