"""DuckDB reference queries for the jobs in ``maps``. They compare all pairs, so use them only on small tables."""

from wardlens.plans.shared_sql import (
    CELL_BINS,
    CLEAN,
    HALF_EVEN_CELL_BINS,
    HAS_COORDINATES,
    IS_ELEVATOR,
    LOCATED_HISTORY,
    miles,
)

_CELLS_ADJACENT = (
    "abs(a.lat_bin - b.lat_bin) < 0.0015 AND abs(a.lon_bin - b.lon_bin) < 0.0015"
)

GRID_COUNTS = f"SELECT {HALF_EVEN_CELL_BINS}, count(*) AS requests FROM {LOCATED_HISTORY} GROUP BY 1, 2"

HOTSPOTS_BY_AREA_AND_TYPE = f"""
WITH cells AS (
    SELECT borough, complaint_type, {CELL_BINS}, count(*) AS n, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
    FROM {LOCATED_HISTORY} WHERE borough IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT borough, complaint_type,
    (row_number() OVER (PARTITION BY borough, complaint_type ORDER BY n DESC, lat_bin, lon_bin))::INTEGER AS place,
    lat_bin, lon_bin, n AS complaints_in_bin, avg_lat, avg_lon,
    n / sum(n) OVER (PARTITION BY borough, complaint_type) AS share
FROM cells QUALIFY place <= 3
"""

HOTSPOT_DRIFT = f"""
WITH cells AS (
    SELECT borough, year(created_date)::INTEGER AS year, {CELL_BINS}, count(*) AS complaints_in_bin FROM {LOCATED_HISTORY}
    WHERE {IS_ELEVATOR} AND borough IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2, 3, 4
), yearly AS (
    SELECT DISTINCT ON (borough, year) * FROM cells ORDER BY complaints_in_bin DESC, lat_bin, lon_bin
)
SELECT a.*, if(b.year IS NULL, NULL, {miles("a.lat_bin", "a.lon_bin", "b.lat_bin", "b.lon_bin")}) AS moved_miles
FROM yearly a ASOF LEFT JOIN yearly b ON a.borough = b.borough AND a.year > b.year
"""

HOTSPOT_SIGNIFICANCE = f"""
WITH cells AS (
    SELECT {CELL_BINS}, count(*) AS requests FROM {LOCATED_HISTORY} WHERE {IS_ELEVATOR} GROUP BY 1, 2
), city AS (
    SELECT count(*) AS n, avg(requests) AS mean, stddev_pop(requests) AS sd FROM cells
), around AS (
    SELECT a.*, count(*) AS k, sum(b.requests) AS total FROM cells a JOIN cells b ON {_CELLS_ADJACENT} GROUP BY ALL
)
SELECT lat_bin, lon_bin, requests, k::INTEGER AS near_cells, total::BIGINT AS near_requests,
    if(sd = 0 OR k = n, NULL, (total - mean * k) / (sd * sqrt((n * k - k * k) / (n - 1)))) AS z_score
FROM around, city
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE cells AS (
    SELECT {CELL_BINS}, count(*) AS n, sum(latitude) AS lats, sum(longitude) AS lons FROM {LOCATED_HISTORY} GROUP BY 1, 2
), dense AS (
    SELECT *, row_number() OVER (ORDER BY lat_bin, lon_bin) AS id FROM cells WHERE n >= (SELECT avg(n) FROM cells)
), touches AS (
    SELECT a.id, b.id AS other FROM dense a JOIN dense b ON {_CELLS_ADJACENT}
), reached(id, origin) AS (
    SELECT id, id FROM dense UNION SELECT other, origin FROM reached JOIN touches USING (id) WHERE origin < other
)
SELECT arg_min(lat_bin, id) AS lat_bin, arg_min(lon_bin, id) AS lon_bin, count(*) AS cells, sum(n)::BIGINT AS requests,
    sum(lats) / sum(n) AS avg_lat, sum(lons) / sum(n) AS avg_lon
FROM dense JOIN (SELECT id, min(origin) AS region FROM reached GROUP BY 1) USING (id) GROUP BY region
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE points AS (
    SELECT latitude, longitude, count(*) AS complaints, row_number() OVER (ORDER BY latitude, longitude) AS id
    FROM {CLEAN} WHERE {HAS_COORDINATES} GROUP BY 1, 2
), neighbours AS (
    SELECT a.id, b.id AS other, b.complaints FROM points a, points b
    WHERE {miles("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.1
), core AS (
    SELECT id FROM neighbours GROUP BY 1 HAVING sum(complaints) >= 5
), reached(id, origin) AS (
    SELECT id, id FROM core UNION SELECT other, origin FROM reached JOIN core USING (id) JOIN neighbours USING (id)
), clusters AS (
    SELECT id, min(origin) AS origin FROM reached GROUP BY 1
)
SELECT point.latitude, point.longitude, point.complaints,
    CASE WHEN point.id IN (FROM core) THEN 'core' WHEN origin IS NULL THEN 'noise' ELSE 'border' END AS role,
    lowest.latitude AS cluster_lat, lowest.longitude AS cluster_lon
FROM points point LEFT JOIN clusters USING (id) LEFT JOIN points lowest ON lowest.id = origin
"""

BEST_COVERING_CELLS = f"""
WITH points AS (
    SELECT latitude, longitude FROM {CLEAN} WHERE {HAS_COORDINATES}
), cells AS (
    SELECT {CELL_BINS}, count(*) AS complaints_in_bin FROM points GROUP BY 1, 2
)
SELECT lat_bin, lon_bin, complaints_in_bin, count(*) AS complaints_in_reach,
    row_number() OVER (ORDER BY count(*) DESC, lat_bin, lon_bin) AS place
FROM cells, points WHERE {miles("latitude", "longitude", "lat_bin", "lon_bin")} <= 1 GROUP BY 1, 2, 3
"""
