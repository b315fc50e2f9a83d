"""DuckDB reference query for the job in ``end_to_end``."""

from wardlens.plans.shared_sql import (
    CELL_BINS,
    HALF_EVEN_CELL_BINS,
    HAS_COORDINATES,
    IN_EXTRACT_WINDOW,
    MILES_TO_SITE,
)

RUN_ALL_STAGES = f"""
WITH extracted AS (
    SELECT * FROM service_requests WHERE lower(complaint_type) = 'elevator' AND {IN_EXTRACT_WINDOW}
), points AS (
    SELECT * FROM extracted WHERE upper(borough) = 'MANHATTAN' AND {HAS_COORDINATES}
), site AS (
    SELECT {CELL_BINS}, avg(latitude) AS site_lat, avg(longitude) AS site_lon
    FROM points GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1
), near AS (
    SELECT count(DISTINCT coalesce(complaint_type, '')) AS types, count(DISTINCT year(created_date)) AS years
    FROM (SELECT * FROM request_history WHERE {HAS_COORDINATES}), site
    WHERE created_date IS NOT NULL AND {MILES_TO_SITE} <= 1
)
SELECT unnest(['raw', 'clean', 'csv_export', 'parquet_export']) AS output, count(*) AS row_count FROM extracted
UNION ALL SELECT 'by_borough', count(DISTINCT coalesce(borough, '')) FROM extracted
UNION ALL SELECT 'by_month', count(DISTINCT month(created_date)) FROM extracted
UNION ALL SELECT 'by_quarter', count(DISTINCT quarter(created_date)) FROM extracted
UNION ALL SELECT unnest(['top_types', 'total', 'avg_days', 'avg_hours', 'hotspot']), 1
UNION ALL SELECT 'ring', 360
UNION ALL SELECT 'heatmap', count(DISTINCT lat_bin) * count(DISTINCT lon_bin) FROM (SELECT {HALF_EVEN_CELL_BINS} FROM points)
UNION ALL SELECT 'matrix', types FROM near
UNION ALL SELECT 'trends', least(types, 10) * years FROM near
"""
