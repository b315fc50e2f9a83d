"""DuckDB reference queries for the jobs in ``loading``. Jobs that parse downloads are tested against a CSV reader."""

from wardlens.plans.exports_sql import EMPTY_TEXT_AS_NULL
from wardlens.plans.shared_sql import CLEAN, DAYS_TO_CLOSE, IN_EXTRACT_WINDOW

_EXTRACTED = (
    f"service_requests WHERE lower(complaint_type) = 'elevator' AND {IN_EXTRACT_WINDOW}"
)

EXTRACT_REQUESTS = f"SELECT * EXCLUDE (created_at, updated_at) FROM {_EXTRACTED}"

EXTRACT_AND_LOAD = f"SELECT {EMPTY_TEXT_AS_NULL} FROM {_EXTRACTED}"

STORE_RAW_TABLE = "SELECT * FROM service_requests"

CLEAN_REQUESTS = f"SELECT * FROM {CLEAN}"

VALIDATED_LOAD = f"""
SELECT unique_key, created_date, closed_date, {DAYS_TO_CLOSE} AS closed_in_days,
    CASE WHEN created_date IS NULL THEN 'missing_created'
         WHEN closed_date IS NULL THEN 'missing_closed'
         WHEN closed_in_days < 0 THEN 'negative_days'
         WHEN closed_date < created_date THEN 'closed_before_created'
         ELSE 'accepted' END AS verdict
FROM service_requests
"""
