"""DuckDB SQL equivalents of the jobs in ``service_levels``."""

from wardlens.plans.shared_sql import (
    CLEAN,
    DAYS_TO_CLOSE,
    NORMALIZED_HISTORY,
    IS_ELEVATOR,
    hours,
)

_SNAPSHOT = "TIMESTAMP '2025-04-01'"

CLOSING_TIME_PERCENTILES = f"""
WITH grouped AS (
    SELECT borough, complaint_type, count(*) AS n, list_sort(list({DAYS_TO_CLOSE})) AS days
    FROM {NORMALIZED_HISTORY} WHERE closed_date >= created_date GROUP BY 1, 2
)
SELECT borough, complaint_type, n AS closed_requests, list_avg(days) AS avg_days,
    days[ceil(0.5 * n)::BIGINT] AS p50_days, days[ceil(0.9 * n)::BIGINT] AS p90_days,
    days[ceil(0.99 * n)::BIGINT] AS p99_days, days[n] AS max_days
FROM grouped
"""

CLOSURE_SURVIVAL = f"""
WITH watched AS (
    SELECT upper(borough) AS borough, closed_date < {_SNAPSHOT} AS closed,
        if(closed, closed_in_days, {_SNAPSHOT}::DATE - created_date::DATE)::INTEGER AS days
    FROM {CLEAN} WHERE closed_date IS NULL OR closed_date >= created_date
), steps AS (
    SELECT borough, days,
        (SELECT count(*) FROM watched other
         WHERE other.borough IS NOT DISTINCT FROM own.borough AND other.days >= own.days) AS at_risk,
        count(*) AS closures
    FROM watched own WHERE closed GROUP BY 1, 2
)
SELECT *, product(1 - closures / at_risk) OVER (PARTITION BY borough ORDER BY days) AS still_open FROM steps
"""

DAILY_BACKLOG = f"""
WITH used AS (
    SELECT borough, created_date::DATE AS made, closed_date::DATE AS ended FROM {NORMALIZED_HISTORY}
    WHERE {IS_ELEVATOR} AND created_date IS NOT NULL AND (closed_date IS NULL OR closed_date >= created_date)
), calendar AS (
    SELECT unnest(generate_series(min(made), max(made), INTERVAL 1 DAY))::DATE AS day FROM used
)
SELECT borough, day, count(*) FILTER (made = day) AS opened, count(*) FILTER (ended = day) AS closed,
    count(*) FILTER (made <= day AND (ended IS NULL OR ended > day)) AS backlog
FROM used, calendar GROUP BY 1, 2
"""

OVERDUE_BY_AGENCY = f"""
SELECT agency, lower(complaint_type) AS complaint_type, count(*) AS requests,
    count(*) FILTER (due_date IS NULL) AS no_deadline,
    count(*) FILTER (closed AND closed_date <= due_date) AS on_time,
    count(*) FILTER (closed AND closed_date > due_date) AS closed_late,
    count(*) FILTER (NOT closed AND due_date < {_SNAPSHOT}) AS overdue,
    count(*) FILTER (NOT closed AND due_date >= {_SNAPSHOT}) AS not_yet_due,
    avg({hours("due_date", _SNAPSHOT)}) FILTER (NOT closed AND due_date < {_SNAPSHOT}) AS avg_overdue_hours
FROM (SELECT *, coalesce(closed_date <= {_SNAPSHOT}, false) AS closed FROM service_requests) GROUP BY 1, 2
"""

REPEAT_AFTER_CLOSURE = f"""
WITH used AS (
    SELECT * FROM request_history WHERE {IS_ELEVATOR} AND bbl IS NOT NULL
), closures AS (
    SELECT bbl, closed_date,
        (SELECT min(later.created_date) FROM used later
         WHERE later.bbl = own.bbl AND later.unique_key != own.unique_key AND later.created_date > own.closed_date
           AND later.created_date <= own.closed_date + INTERVAL 720 HOURS) AS returned
    FROM used own WHERE closed_date >= created_date
)
SELECT bbl, count(*) AS closures, count(returned) AS came_back, count(returned) / count(*) AS return_rate,
    avg({hours("closed_date", "returned")}) AS avg_hours_to_return
FROM closures GROUP BY 1
"""
