"""DuckDB SQL equivalents of the jobs in ``siting``. These use cross joins, so they only suit small tables."""

from wardlens.plans.shared_sql import (
    CELL_BINS,
    CLEAN,
    HAS_COORDINATES,
    IS_ELEVATOR,
    LOCATED_HISTORY,
    MILES_TO_SITE,
    SERVICE_AREAS,
)

_DEMAND = f"(SELECT row_number() OVER () AS request, latitude, longitude FROM {LOCATED_HISTORY} WHERE {IS_ELEVATOR})"

SERVICE_RING = f"""
SELECT site_id, vertex::INTEGER AS vertex,
    site_lat + radius * sin(2 * pi() * vertex / 359) / 69 AS lat,
    site_lon + radius * cos(2 * pi() * vertex / 359) / (69 * cos(radians(site_lat))) AS lon
FROM {SERVICE_AREAS}, range(360) vertices(vertex)
"""

SITE_DEMAND_BY_YEAR = f"""
SELECT site_id, year(created_date)::INTEGER AS year, complaint_type, count(*) AS requests_in_radius
FROM {LOCATED_HISTORY}, {SERVICE_AREAS} WHERE {MILES_TO_SITE} <= radius GROUP BY 1, 2, 3
"""

NEAREST_SITE_WORKLOAD = f"""
WITH assigned AS (
    SELECT DISTINCT ON (request) site_id, {MILES_TO_SITE} AS miles FROM {_DEMAND}, {SERVICE_AREAS}
    ORDER BY miles, site_id
)
SELECT site_id, count(miles) AS requests, count(*) FILTER (miles > radius) AS beyond_radius,
    avg(miles) AS avg_miles, max(miles) AS max_miles
FROM {SERVICE_AREAS} LEFT JOIN assigned USING (site_id) GROUP BY 1
"""

SITE_OVERLAP = f"""
WITH covers AS MATERIALIZED (
    SELECT request, site_id, count(*) OVER (PARTITION BY site_id) AS reach
    FROM {_DEMAND}, {SERVICE_AREAS} WHERE {MILES_TO_SITE} <= radius
)
SELECT a.site_id AS site_a, b.site_id AS site_b, count(*) AS shared_requests,
    count(*) / (a.reach + b.reach - count(*)) AS overlap
FROM covers a JOIN covers b ON a.request = b.request AND a.site_id < b.site_id GROUP BY 1, 2, a.reach, b.reach
"""

COVERAGE_GAPS = f"""
WITH judged AS (
    SELECT incident_zip, EXISTS (FROM {SERVICE_AREAS} WHERE {MILES_TO_SITE} <= radius) AS reached
    FROM {CLEAN} WHERE {HAS_COORDINATES}
    UNION ALL
    SELECT incident_zip, NULL FROM {CLEAN} WHERE NOT {HAS_COORDINATES}
)
SELECT incident_zip, count(*) AS requests, count(*) - count(reached) AS unlocated, count(*) FILTER (reached) AS covered,
    count(*) FILTER (NOT reached) AS uncovered, uncovered / nullif(count(reached), 0) AS uncovered_share
FROM judged GROUP BY 1
"""

BATCH_SITE_STUDIES = f"""
WITH cells AS (
    SELECT study_id, radius_miles, {CELL_BINS}, count(*) AS n, avg(latitude) AS site_lat, avg(longitude) AS site_lon
    FROM study_settings JOIN service_requests
        ON lower(complaint_type) = lower(kind) AND lower(borough) = lower(area) AND year(created_date) = study_year
    WHERE {HAS_COORDINATES} GROUP BY 1, 2, 3, 4
), sites AS (
    SELECT *, sum(n) OVER (PARTITION BY study_id) AS points FROM cells
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY n DESC, lat_bin, lon_bin) = 1
), demand AS (
    SELECT study_id, count(*) AS near FROM sites, {LOCATED_HISTORY} WHERE {MILES_TO_SITE} <= radius_miles GROUP BY 1
)
SELECT study_id, coalesce(points, 0)::BIGINT AS points, n AS complaints_in_bin, site_lat, site_lon,
    if(n IS NULL, NULL, coalesce(near, 0)) AS requests_in_radius
FROM study_settings LEFT JOIN sites USING (study_id) LEFT JOIN demand USING (study_id)
"""
