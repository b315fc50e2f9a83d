"""DuckDB reference queries for the output of the ``monitors`` jobs after the entire feed is processed."""

from wardlens.plans.checks_sql import VIOLATION_CONDITIONS
from wardlens.plans.shared_sql import (
    CELL_BINS,
    HAS_COORDINATES,
    IS_ELEVATOR,
    percentage,
)

STREAM_BOROUGH_SHARES = f"""
SELECT upper(borough) AS borough, count(*) AS total_complaints, count(*) - count(closed_date) AS open_complaints,
    {percentage("count(*)", "sum(count(*)) OVER ()")} AS pct_complaints
FROM (
    FROM request_updates
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)
WHERE {IS_ELEVATOR} GROUP BY 1
"""

STREAM_DAILY_VOLUME = """
SELECT updated_at::DATE AS day, upper(borough) AS borough, count(*) FILTER (NOT late) AS updates,
    count(*) FILTER (NOT late AND lower(status) = 'closed') AS closures, count(*) FILTER (late) AS late_updates
FROM (SELECT DISTINCT ON (update_id) *, received_at > updated_at + INTERVAL 72 HOURS AS late FROM request_updates)
WHERE updated_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOTSPOTS = f"""
WITH counts AS (
    SELECT created_date::DATE - back::INTEGER AS window_start, {CELL_BINS}, count(DISTINCT unique_key) AS requests
    FROM request_updates, range(7) days(back)
    WHERE created_date IS NOT NULL AND {HAS_COORDINATES} AND {IS_ELEVATOR} GROUP BY 1, 2, 3
)
FROM counts QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, lat_bin, lon_bin) <= 5
"""

_VIOLATION_COUNTS_SQL = ", ".join(
    f"count(DISTINCT update_id) FILTER ({condition}) AS {rule}"
    for rule, condition in VIOLATION_CONDITIONS.items()
)

STREAM_QUALITY_MONITOR = f"""
SELECT received_at::DATE AS day, count(DISTINCT update_id) AS deliveries, count(*) - deliveries AS redeliveries,
    {_VIOLATION_COUNTS_SQL}
FROM request_updates GROUP BY 1
"""
