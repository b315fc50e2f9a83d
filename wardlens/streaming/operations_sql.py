"""DuckDB reference queries for the output of the ``operations`` jobs after all input is processed."""

from wardlens.plans.shared_sql import (
    HAS_COORDINATES,
    IS_ELEVATOR,
    MILES_TO_SITE,
    SERVICE_AREAS,
    hours,
)

STREAM_SITE_DISPATCH = f"""
WITH openings AS (
    SELECT DISTINCT ON (update_id) * FROM request_updates WHERE lower(status) = 'open' AND {IS_ELEVATOR}
), routes AS (
    SELECT DISTINCT ON (update_id) update_id, site_id, {MILES_TO_SITE} AS distance_miles
    FROM (FROM openings WHERE {HAS_COORDINATES}), {SERVICE_AREAS}
    WHERE distance_miles <= radius ORDER BY distance_miles, site_id
)
SELECT update_id, unique_key,
    CASE WHEN site_id IS NOT NULL THEN 'dispatched'
         WHEN {HAS_COORDINATES} THEN 'out_of_reach' ELSE 'unlocated' END AS outcome,
    site_id, distance_miles
FROM openings LEFT JOIN routes USING (update_id)
"""

STREAM_OUTAGE_EPISODES = f"""
WITH calls AS (
    SELECT bbl, created_date, unique_key,
        created_date > lag(created_date) OVER (PARTITION BY bbl ORDER BY created_date) + INTERVAL 48 HOURS AS after_gap
    FROM service_requests WHERE bbl IS NOT NULL AND created_date IS NOT NULL AND {IS_ELEVATOR}
)
SELECT bbl, min(created_date) AS first_created, max(created_date) AS last_created,
    count(DISTINCT unique_key) AS requests
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY bbl ORDER BY created_date) AS episode FROM calls)
GROUP BY bbl, episode
"""

STREAM_OPEN_TO_CLOSE = f"""
WITH openings AS (
    SELECT unique_key, min(updated_at) AS opened_at FROM request_updates WHERE lower(status) = 'open' GROUP BY 1
)
SELECT unique_key, opened_at,
    min({hours("opened_at", "updated_at")}) FILTER (lower(status) != 'open') AS hours_to_response,
    min({hours("opened_at", "updated_at")}) FILTER (lower(status) = 'closed') AS hours_to_close
FROM openings JOIN request_updates USING (unique_key) WHERE updated_at >= opened_at GROUP BY 1, 2
"""
