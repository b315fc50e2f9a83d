"""DuckDB SQL equivalents of the jobs in ``reports``."""

from wardlens.plans.shared_sql import (
    CLEAN,
    DENSEST_CELL,
    IS_ELEVATOR,
    hours,
    percentage,
)

_COUNT_AND_SHARE = f"count(*) AS total_complaints, {percentage('count(*)', 'sum(count(*)) OVER ()')} AS pct_complaints"

TOTAL_COUNT = f"SELECT count(*) AS total_complaints FROM {CLEAN}"

AVG_DAYS_TO_CLOSE = (
    f"SELECT round(avg(closed_in_days * 100)) / 100 AS avg_days_to_close FROM {CLEAN}"
)

AVG_HOURS_TO_UPDATE = f"""
SELECT round(avg({hours("created_at", "updated_at")}), 2) AS hours_to_update_status FROM {CLEAN}
"""

SHARE_BY_BOROUGH = f"SELECT borough, {_COUNT_AND_SHARE} FROM {CLEAN} GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"

SHARE_BY_MONTH = f"""
SELECT monthname(created_date) AS month, {_COUNT_AND_SHARE} FROM {CLEAN} GROUP BY 1 ORDER BY 2 DESC, 1
"""

SHARE_BY_QUARTER = f"""
SELECT concat('Q', quarter(created_date)) AS quarter_name, {_COUNT_AND_SHARE} FROM {CLEAN} GROUP BY 1 ORDER BY 2 DESC, 1
"""

SHARE_BY_ZIP = f"""
SELECT incident_zip, {_COUNT_AND_SHARE},
    (row_number() OVER (ORDER BY count(*) DESC, incident_zip NULLS LAST))::INTEGER AS place
FROM {CLEAN} GROUP BY 1
"""

SHARE_BY_YEAR = f"""
SELECT strftime(created_date, '%Y') AS year, {_COUNT_AND_SHARE} FROM request_history WHERE {IS_ELEVATOR} GROUP BY 1
"""

TOP_TYPES = f"SELECT complaint_type, count(*) AS issues FROM {CLEAN} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"

PREVIEW_CLOSED = f"""
SELECT created_date, closed_date, closed_in_days FROM {CLEAN}
WHERE closed_in_days IS NOT NULL ORDER BY 1 DESC, 2 DESC LIMIT 10
"""

INSIGHT_SUMMARY = f"""
WITH boroughs AS ({SHARE_BY_BOROUGH} LIMIT 1), months AS ({SHARE_BY_MONTH} LIMIT 1),
    quarters AS ({SHARE_BY_QUARTER} LIMIT 1), site AS {DENSEST_CELL}
SELECT ({TOTAL_COUNT}) AS total_complaints,
    ({AVG_DAYS_TO_CLOSE}) AS avg_days_to_close,
    ({AVG_HOURS_TO_UPDATE}) AS hours_to_update_status,
    (SELECT borough FROM boroughs) AS top_borough, (SELECT pct_complaints FROM boroughs) AS top_borough_pct,
    (SELECT month FROM months) AS top_month, (SELECT pct_complaints FROM months) AS top_month_pct,
    (SELECT quarter_name FROM quarters) AS top_quarter, (SELECT pct_complaints FROM quarters) AS top_quarter_pct,
    (SELECT avg_lat FROM site) AS site_lat, (SELECT avg_lon FROM site) AS site_lon
"""
