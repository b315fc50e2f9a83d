"""DuckDB reference queries for the jobs in ``exports``."""

from wardlens.plans.shared_sql import CLEAN, HAS_COORDINATES
from wardlens.schema import REQUEST_FIELDS, TEXT

EMPTY_TEXT_AS_NULL = "* REPLACE ({})".format(
    ", ".join(
        f"nullif({name}, '') AS {name}"
        for name, data_type in REQUEST_FIELDS.items()
        if data_type == TEXT
    )
)

EXPORT_CLEAN_CSV = f"SELECT {EMPTY_TEXT_AS_NULL} FROM {CLEAN}"

EXPORT_CLEAN_PARQUET = f"SELECT * FROM {CLEAN}"

EXPORT_CLEAN_TABLE = f"SELECT complaint_type, count(*) AS issues FROM {CLEAN} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"

CSV_ROUND_TRIP = f"SELECT {EMPTY_TEXT_AS_NULL} FROM service_requests"

ARCHIVE_HISTORY_BY_YEAR = f"""
SELECT strftime(created_date, '%Y') AS year, count(*) AS requests, count(DISTINCT unique_key) AS distinct_keys,
    count(*) FILTER ({HAS_COORDINATES}) AS located, min(created_date) AS first_created, max(created_date) AS last_created
FROM request_history GROUP BY 1
"""

ARCHIVED_YEAR = (
    "SELECT *, '2022' AS year FROM request_history WHERE year(created_date) = 2022"
)

PUBLISH_FOR_OUTSIDE_READERS = f"""
SELECT 'clean_elevator_requests.' || format AS path, strftime(created_date, '%Y-%m') AS month, count(*) AS requests,
    count(closed_in_days) AS closed_requests, sum(closed_in_days)::BIGINT AS total_days
FROM {CLEAN}, (VALUES ('csv'), ('parquet')) formats(format) GROUP BY 1, 2
"""
