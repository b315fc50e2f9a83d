"""DuckDB reference queries for the jobs in ``maintenance``, each computed as a full rebuild."""

from wardlens.plans.shared_sql import HAS_COORDINATES, IS_ELEVATOR, build_clean_sql

_ALL_VERSIONS = "(FROM service_requests UNION ALL BY NAME FROM request_updates)"

UPSERT_REQUESTS = f"""
SELECT unique_key, updated_at, closed_date, status, complaint_type, borough,
    CASE WHEN unique_key NOT IN (SELECT unique_key FROM service_requests) THEN 'inserted'
         WHEN update_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM {_ALL_VERSIONS}
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY
    updated_at DESC, update_id DESC, closed_date DESC, status DESC, complaint_type DESC, borough DESC) = 1
"""

_CURRENT_VERSIONS = f"""(
    FROM {_ALL_VERSIONS} QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY
        updated_at DESC, update_id DESC, closed_date DESC, created_date DESC, complaint_type DESC) = 1)"""

INCREMENTAL_CLEAN_REFRESH = f"""
SELECT unique_key, created_date, closed_date, updated_at, complaint_type, closed_in_days
FROM {build_clean_sql(_CURRENT_VERSIONS)}
"""

BACKFILL_HISTORY = """
WITH fresh AS (
    SELECT strftime(created_date, '%Y-%m') AS month, unique_key, closed_date, true AS backfilled
    FROM service_requests WHERE month BETWEEN '2023-10' AND '2024-12'
), stored AS (
    SELECT strftime(created_date, '%Y-%m') AS month, unique_key, closed_date, false FROM request_history
)
SELECT month, count(*) AS requests, count(DISTINCT unique_key) AS distinct_keys, count(closed_date) AS closed_requests,
    backfilled
FROM (FROM fresh UNION ALL FROM stored ANTI JOIN fresh USING (month)) GROUP BY month, backfilled
"""

REQUEST_STATUS_PERIODS = """
WITH versions AS (
    SELECT DISTINCT ON (unique_key, updated_at) unique_key, updated_at, lower(status) AS status
    FROM request_updates WHERE updated_at IS NOT NULL ORDER BY update_id DESC
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY updated_at)
        - row_number() OVER (PARTITION BY unique_key, status ORDER BY updated_at) AS run
    FROM versions
)
SELECT unique_key, min(updated_at) AS valid_from,
    lead(min(updated_at)) OVER (PARTITION BY unique_key ORDER BY min(updated_at)) AS valid_to,
    status, count(*) AS versions
FROM numbered GROUP BY unique_key, status, run
"""

FILL_MISSING_COORDINATES = f"""
WITH judged AS (
    SELECT *, {HAS_COORDINATES} AND NOT (latitude = 0 AND longitude = 0) AS usable FROM request_history
), usual AS (
    SELECT bbl, latitude, longitude FROM judged WHERE usable GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT unique_key, bbl, usual.latitude, usual.longitude, usual.latitude IS NOT NULL AS filled
FROM judged LEFT JOIN usual USING (bbl) WHERE NOT usable
"""

REPORT_AS_OF_EACH_DAY = f"""
WITH days AS (
    SELECT unnest(generate_series(min(received_at)::DATE - 1, max(received_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM request_updates
), standing AS (
    SELECT day, unique_key, borough, created_date, closed_date, complaint_type
    FROM days JOIN {_ALL_VERSIONS} ON coalesce(received_at::DATE, DATE '-infinity') <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, unique_key
        ORDER BY updated_at DESC, update_id DESC, closed_date DESC, created_date DESC, complaint_type DESC, borough DESC
    ) = 1
), counted AS (
    SELECT day, borough, list(unique_key) AS keys, avg(closed_date::DATE - created_date::DATE) AS avg_days_to_close
    FROM standing WHERE year(created_date) = 2024 AND {IS_ELEVATOR} GROUP BY 1, 2
), filled AS (
    SELECT days.day, boroughs.borough, coalesce(keys, []) AS today, avg_days_to_close,
        lag(today) OVER (PARTITION BY boroughs.borough ORDER BY days.day) AS yesterday
    FROM days CROSS JOIN (SELECT DISTINCT borough FROM counted) boroughs
    LEFT JOIN counted ON counted.day = days.day AND counted.borough IS NOT DISTINCT FROM boroughs.borough
)
SELECT day, borough, len(today) AS total_complaints,
    len(list_distinct(today || yesterday)) - len(yesterday) AS added,
    len(yesterday) - len(today) + added AS removed, avg_days_to_close
FROM filled
"""
