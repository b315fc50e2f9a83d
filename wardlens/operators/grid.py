"""Request counts per grid cell: density layers and hotspots.

Requests are aggregated to cells first. The number of cells depends on the city's area, not on the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
)

from wardlens.functions.geo import (
    Rounding,
    cell_centre,
    cell_index,
    distance_miles,
    has_finite_coordinates,
)
from wardlens.functions.numbers import sum_if
from wardlens.functions.text import equals_any
from wardlens.operators.joins import lookup_join, estimate_total_bytes
from wardlens.operators.ranking import global_aggregate, top_per_group
from wardlens.session import get_target_parallelism
from wardlens.settings import CityMap
from wardlens.workspace import materialize

CELL_COLS = ["lat_bin", "lon_bin"]
LOCATION = ["latitude", "longitude"]

# Target size of each hash bucket (``strip``) of longitude bins when building a zero-filled grid.
STRIP_BYTES = 256 * 1024


def is_study_point(complaint_type: str, borough: str) -> Column:
    """Return a predicate for requests with finite coordinates and the given type and borough (case-insensitive)."""
    return (
        has_finite_coordinates()
        & equals_any("complaint_type", [complaint_type])
        & equals_any("borough", [borough])
    )


def located(requests: DataFrame) -> DataFrame:
    """Cast the coordinates to double and filter to requests where both are finite."""
    return requests.withColumns(
        {name: col(name).cast("double") for name in LOCATION}
    ).filter(has_finite_coordinates())


def filter_to_city_bounds(requests: DataFrame, city: CityMap) -> DataFrame:
    """Filter to requests inside the city's bounding box, which excludes placeholder and swapped coordinates."""
    lat, lon = map(col, LOCATION)
    return requests.filter(
        lat.between(city.south, city.north) & lon.between(city.west, city.east)
    )


def geo_points(requests: DataFrame, complaint_type: str, borough: str) -> DataFrame:
    """Return ``latitude`` and ``longitude`` for requests of the given type and borough, keeping duplicates."""
    return (
        located(requests)
        .filter(is_study_point(complaint_type, borough))
        .select(*LOCATION)
    )


def count_locations(requests: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``requests`` per group and distinct point, reducing each high-volume location to a single row."""
    return (
        located(requests)
        .groupBy(*group_cols, *LOCATION)
        .agg(count("*").alias("requests"))
    )


def grid_counts(
    requests: DataFrame, decimals: int = 3, rounding: Rounding = "half_even"
) -> DataFrame:
    """Count ``requests`` in each non-empty cell."""
    return (
        located(requests)
        .groupBy(*_bin_columns(decimals, rounding))
        .agg(count("*").alias("requests"))
    )


def cell_summaries(
    requests: DataFrame, group_cols: Sequence[str] = (), decimals: int = 3
) -> DataFrame:
    """Compute ``complaints_in_bin`` and the centroid (``avg_lat``, ``avg_lon``) per group and non-empty cell."""
    return (
        located(requests)
        .groupBy(*group_cols, *_bin_columns(decimals, "half_away"))
        .agg(
            count("*").alias("complaints_in_bin"),
            avg("latitude").alias("avg_lat"),
            avg("longitude").alias("avg_lon"),
        )
    )


def with_row_and_column(cells: DataFrame, decimals: int = 3) -> DataFrame:
    """Add ``row`` and ``column`` grid indices, which step by one between adjacent cells."""
    return cells.withColumns(
        {
            "row": cell_index("lat_bin", decimals),
            "column": cell_index("lon_bin", decimals),
        }
    )


def explode_neighbours(cells: DataFrame) -> DataFrame:
    """Explode each cell into its 3x3 neighbourhood (``near_row``, ``near_column``), including the cell itself."""
    for axis in ("row", "column"):
        indices = array_distinct(array(col(axis) - 1, col(axis), col(axis) + 1))
        cells = cells.withColumn(f"near_{axis}", explode(indices))
    return cells


def density_grid(cells: DataFrame) -> DataFrame:
    """Zero-fill ``grid_counts`` over the Cartesian product of the observed ``lat_bin`` and ``lon_bin`` values.

    Longitude bins are hashed into buckets of bounded size, and each latitude bin is joined to every bucket.
    """
    lon_axis = cells.select("lon_bin").distinct()
    axis_bytes = estimate_total_bytes(lon_axis)
    n_buckets = axis_bytes // STRIP_BYTES + 1
    rows = (
        cells.select("lat_bin")
        .distinct()
        .withColumn("strip", explode(sequence(lit(0), lit(n_buckets - 1))))
    )
    rows = rows.repartition(
        get_target_parallelism(cells.sparkSession), "lat_bin", "strip"
    )
    columns = lon_axis.withColumn("strip", pmod(F.hash("lon_bin"), n_buckets))
    full_grid = lookup_join(rows, columns, ["strip"], lookup_bytes=2 * axis_bytes).drop(
        "strip"
    )
    return full_grid.join(cells, CELL_COLS, "left").fillna({"requests": 0})


def density_matrix(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pivot a ``density_grid`` into a matrix header and records, stored as ``fields`` arrays to support any width.

    Records are ordered south to north. Each has its ``lat_bin`` followed by one count per ``lon_bin``, west to east.
    """

    def collect_fields(row_label: Column, value_col: str) -> Column:
        ordered = sort_array(
            collect_list(
                struct("lon_bin", col(value_col).cast("string").alias("field"))
            )
        )
        return array_prepend(ordered["field"], row_label).alias("fields")

    header = (
        grid.select("lon_bin").distinct().agg(collect_fields(lit("lat_bin"), "lon_bin"))
    )
    records = grid.groupBy("lat_bin").agg(
        collect_fields(col("lat_bin").cast("string"), "requests")
    )
    return header, records.orderBy("lat_bin").select("fields")


def hotspot(points: DataFrame, decimals: int = 3, k: int = 1) -> DataFrame:
    """Return the top ``k`` cells by request count. The suggested site is the points' centroid, not the cell centre."""
    return (
        cell_summaries(points, decimals=decimals).orderBy(*_cell_rank_order()).limit(k)
    )


def hotspots_per_group(
    requests: DataFrame, group_cols: Sequence[str], decimals: int = 3, k: int = 3
) -> DataFrame:
    """Return each group's top ``k`` cells by request count, with their rank (``place``) and ``share`` of its points.

    Requests with a null in any grouping column are dropped.
    """
    cells = materialize(
        cell_summaries(requests.dropna(subset=group_cols), group_cols, decimals)
    )
    totals = cells.groupBy(*group_cols).agg(F.sum("complaints_in_bin").alias("points"))
    top_cells = top_per_group(cells, group_cols, _cell_rank_order(), k).join(
        totals, list(group_cols)
    )
    share = (col("complaints_in_bin") / col("points")).alias("share")
    return top_cells.select(
        *group_cols,
        "place",
        *CELL_COLS,
        "complaints_in_bin",
        "avg_lat",
        "avg_lon",
        share,
    )


def hotspot_drift(requests: DataFrame, decimals: int = 3) -> DataFrame:
    """Return the top cell per borough and year, with the miles it moved since the borough's previous year with data."""
    keys = ["borough", "year"]
    with_year = requests.withColumn("year", year("created_date")).dropna(subset=keys)
    yearly = top_per_group(
        cell_summaries(with_year, keys, decimals), keys, _cell_rank_order(), 1
    )
    prev = [
        lag(name).over(Window.partitionBy("borough").orderBy("year"))
        for name in CELL_COLS
    ]
    return yearly.select(
        *keys,
        *CELL_COLS,
        "complaints_in_bin",
        distance_miles(*CELL_COLS, *prev).alias("moved_miles"),
    )


def hotspot_significance(requests: DataFrame, decimals: int = 3) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic over each cell's 3x3 neighbourhood, considering only non-empty cells.

    A high ``z_score`` means that the neighbourhood has more requests than expected by chance. It is null when all
    cells have the same count or the neighbourhood covers the entire grid.
    """
    cells = materialize(
        with_row_and_column(grid_counts(requests, decimals, "half_away"), decimals)
    )
    is_centre = (col("near_row") == col("row")) & (col("near_column") == col("column"))
    neighbourhoods = (
        explode_neighbours(cells)
        .groupBy("near_row", "near_column")
        .agg(
            *[F.max(when(is_centre, col(name))).alias(name) for name in CELL_COLS],
            sum_if(is_centre, "requests").alias("requests"),
            count("*").cast("int").alias("near_cells"),
            F.sum("requests").alias("near_requests"),
        )
        .filter(col("requests") > 0)
    )
    moments = struct(
        count("*").alias("n"),
        avg("requests").alias("mean"),
        stddev_pop("requests").alias("sd"),
    )
    city_stats, k = col("city"), col("near_cells")
    std_error = city_stats["sd"] * sqrt(
        try_divide(city_stats["n"] * k - k * k, city_stats["n"] - 1)
    )
    z_score = try_divide(col("near_requests") - city_stats["mean"] * k, std_error)
    return neighbourhoods.withColumn("city", global_aggregate(cells, moments)).select(
        *CELL_COLS, "requests", "near_cells", "near_requests", z_score.alias("z_score")
    )


def _bin_columns(decimals: int, rounding: Rounding) -> list[Column]:
    return [
        cell_centre(coordinate, decimals, rounding).alias(name)
        for coordinate, name in zip(LOCATION, CELL_COLS)
    ]


def _cell_rank_order() -> list[Column | str]:
    return [desc("complaints_in_bin"), *CELL_COLS]
