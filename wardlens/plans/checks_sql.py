"""DuckDB reference queries for the jobs in ``checks``. Jobs that parse downloads are tested against a CSV reader."""

from wardlens.plans.shared_sql import POINTS

VIOLATION_CONDITIONS = {
    "missing_created": "created_date IS NULL",
    "missing_closed": "closed_date IS NULL",
    "closed_before_created": "closed_date < created_date",
    "negative_days": "closed_date::DATE < created_date::DATE",
}

QUALITY_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, '{rule}' AS rule, count(*) FILTER ({condition}) AS violations,
    count(*) AS rows_checked FROM {source}"""
    for source in ("service_requests", "request_history")
    for rule, condition in VIOLATION_CONDITIONS.items()
)

PROFILE_COLUMNS = """
WITH layout AS (
    SELECT (row_number() OVER ())::INTEGER AS position, column_name AS name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS type
    FROM (DESCRIBE service_requests)
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM service_requests) ON COLUMNS(*) INTO NAME name VALUE filled_rows
)
SELECT position, name, type, (SELECT count(*) FROM service_requests) - filled_rows AS null_count
FROM layout JOIN filled USING (name)
"""

REQUIRE_POINTS = f"SELECT * FROM {POINTS}"

RECONCILE_HISTORY = """
WITH stacked AS (
    SELECT true AS archived, unique_key, created_date, closed_date, complaint_type, borough FROM request_history
    UNION ALL
    SELECT false, unique_key, created_date, closed_date, complaint_type, borough FROM service_requests
), shared AS (
    SELECT *, (created_date, closed_date, complaint_type, borough) AS variant FROM stacked
    WHERE date_trunc('month', created_date) IN (
        SELECT date_trunc('month', created_date) FROM stacked GROUP BY 1 HAVING count(DISTINCT archived) = 2)
)
SELECT unique_key, count(*) FILTER (archived) AS history_rows, count(*) FILTER (NOT archived) AS raw_rows,
    CASE WHEN raw_rows = 0 THEN 'history_only'
         WHEN history_rows = 0 THEN 'raw_only'
         WHEN count(DISTINCT variant) FILTER (archived) = count(DISTINCT variant)
          AND count(DISTINCT variant) FILTER (NOT archived) = count(DISTINCT variant) THEN 'same'
         ELSE 'changed' END AS verdict
FROM shared GROUP BY 1
"""
