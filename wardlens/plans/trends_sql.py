"""DuckDB SQL equivalents of the jobs in ``trends``."""

from wardlens.plans.shared_sql import DAYS_TO_CLOSE, NORMALIZED_HISTORY

TYPE_GROWTH_BY_YEAR = f"""
WITH used AS (
    SELECT complaint_type, year(created_date) AS made FROM {NORMALIZED_HISTORY} WHERE created_date IS NOT NULL
), counts AS (
    SELECT complaint_type, year::INTEGER AS year, count(*) FILTER (made = year) AS requests
    FROM used, (SELECT unnest(generate_series(min(made), max(made))) AS year FROM used) GROUP BY 1, 2
)
SELECT *, requests - lag(requests) OVER series AS change, change / nullif(lag(requests) OVER series, 0) AS growth,
    (rank() OVER (PARTITION BY year ORDER BY requests DESC))::INTEGER AS place
FROM counts WINDOW series AS (PARTITION BY complaint_type ORDER BY year)
"""

VOLUME_ROLLUP = f"""
WITH used AS (
    SELECT borough, if(closed_date >= created_date, {DAYS_TO_CLOSE}, NULL) AS days,
        unnest(['all', strftime(created_date, '%Y'), strftime(created_date, '%Y-Q') || quarter(created_date),
                strftime(created_date, '%Y-%m')]) AS period
    FROM {NORMALIZED_HISTORY} WHERE created_date IS NOT NULL
)
SELECT period, 'borough' AS scope, borough, count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY period) AS share, avg(days) AS avg_days_to_close
FROM used GROUP BY period, borough
UNION ALL
SELECT period, 'city', NULL, count(*), 1, avg(days) FROM used GROUP BY period
"""

DAILY_SPIKES = f"""
WITH counts AS (
    SELECT complaint_type, created_date::DATE AS day, count(*) AS requests
    FROM {NORMALIZED_HISTORY} WHERE created_date IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2
), baselines AS (
    SELECT own.*, coalesce(earlier.requests, 0) AS usual
    FROM (SELECT *, unnest(range(1, 29))::INTEGER AS back FROM counts) own
    LEFT JOIN counts earlier ON earlier.complaint_type = own.complaint_type AND earlier.day = own.day - back
    WHERE own.requests >= 3 AND own.day - 28 >= (SELECT min(day) FROM counts)
)
SELECT complaint_type, day, requests, avg(usual) AS baseline_mean, stddev_pop(usual) AS baseline_sd
FROM baselines GROUP BY 1, 2, 3 HAVING requests > baseline_mean + 3 * baseline_sd + 1e-9
"""

SEASONAL_DECOMPOSITION = f"""
WITH counts AS (
    SELECT complaint_type, date_trunc('month', created_date) AS start, count(*) AS counted
    FROM {NORMALIZED_HISTORY} WHERE created_date IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2
), months AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM counts
), series AS (
    SELECT complaint_type, start, month(start) AS calendar_month, coalesce(counted, 0) AS requests,
        list(requests) OVER (
            PARTITION BY complaint_type ORDER BY start ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING
        ) AS near,
        (list_sum(near) - (near[1] + near[13]) / 2) / 12 AS trend
    FROM (SELECT DISTINCT complaint_type FROM counts) CROSS JOIN months LEFT JOIN counts USING (complaint_type, start)
), seasons AS (
    SELECT complaint_type, calendar_month, sum(requests) / nullif(sum(trend), 0) AS ratio,
        if(count(ratio) OVER of_type = 12, ratio / nullif(avg(ratio) OVER of_type, 0), NULL) AS seasonal_index
    FROM series WHERE trend IS NOT NULL GROUP BY 1, 2 WINDOW of_type AS (PARTITION BY complaint_type)
)
SELECT complaint_type, strftime(start, '%Y-%m') AS month, requests, trend, seasonal_index,
    requests / nullif(seasonal_index, 0) AS adjusted_requests
FROM series LEFT JOIN seasons USING (complaint_type, calendar_month)
"""
