"""DuckDB SQL equivalents of the jobs in ``site_study``."""

from wardlens.plans.shared_sql import (
    HALF_EVEN_CELL_BINS,
    DENSEST_CELL,
    HAS_COORDINATES,
    POINTS,
    miles,
)

HOTSPOT = f"SELECT * FROM {DENSEST_CELL}"

DENSITY_GRID = f"""
WITH cells AS (SELECT {HALF_EVEN_CELL_BINS}, count(*) AS requests FROM {POINTS} GROUP BY 1, 2)
SELECT lat_bin, lon_bin, coalesce(requests, 0) AS requests
FROM (SELECT * FROM (SELECT DISTINCT lat_bin FROM cells), (SELECT DISTINCT lon_bin FROM cells))
LEFT JOIN cells USING (lat_bin, lon_bin)
"""

HOTSPOT_HEATMAP = f"""
SELECT grid.lat_bin, grid.lon_bin, requests AS complaints, avg_lat AS site_lat, avg_lon AS site_lon
FROM ({DENSITY_GRID}) grid, {DENSEST_CELL}
"""

ADD_DISTANCE = f"""
SELECT history.*, {miles("latitude", "longitude", "avg_lat", "avg_lon")} AS distance_miles
FROM (SELECT * FROM request_history WHERE {HAS_COORDINATES}) history, {DENSEST_CELL}
"""

WITHIN_RADIUS = f"""
SELECT unique_key, created_date, complaint_type, distance_miles FROM ({ADD_DISTANCE}) WHERE distance_miles <= 1
"""

RADIUS_COUNTS_BY_YEAR = f"""
SELECT strftime(created_date, '%Y') AS year, complaint_type, count(*) AS requests_in_radius
FROM ({WITHIN_RADIUS}) GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

DISTANCE_BANDS = f"""
SELECT lower(complaint_type) AS complaint_type, band / 4 AS outer_miles,
    count(*) FILTER (distance_miles <= band / 4 AND (band = 1 OR distance_miles > (band - 1) / 4)) AS requests_in_band,
    count(*) FILTER (distance_miles <= band / 4) AS requests_within
FROM ({ADD_DISTANCE}), range(1, 13) bands(band) WHERE distance_miles <= 3 GROUP BY 1, 2
"""

NEARBY_BY_YEAR = f"""(
    SELECT nullif(complaint_type, '') AS complaint_type, strftime(created_date, '%Y') AS year
    FROM ({WITHIN_RADIUS}) WHERE created_date IS NOT NULL)"""

_YEAR_COLUMNS = ", ".join(
    f"count(*) FILTER (year = '{year}') AS y{year}" for year in range(2010, 2024)
)

PIVOT_BY_YEAR = f"""
SELECT *, (row_number() OVER (ORDER BY y2022 DESC, complaint_type NULLS LAST))::INTEGER AS place
FROM (SELECT complaint_type, {_YEAR_COLUMNS} FROM {NEARBY_BY_YEAR} WHERE year BETWEEN '2010' AND '2023' GROUP BY 1)
"""

TOP_TRENDS = f"""
WITH near AS {NEARBY_BY_YEAR}, leaders AS (
    SELECT complaint_type FROM near GROUP BY 1 ORDER BY count(*) FILTER (year = '2022') DESC, 1 NULLS LAST LIMIT 10
)
SELECT leaders.complaint_type, year,
    count(*) FILTER (near.complaint_type IS NOT DISTINCT FROM leaders.complaint_type) AS requests
FROM leaders, near GROUP BY 1, 2
"""

NEARBY_DEMAND_TRENDS = TOP_TRENDS
