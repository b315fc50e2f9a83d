"""DuckDB SQL equivalents of the jobs in ``selections``."""

from wardlens.plans.shared_sql import (
    DAYS_TO_CLOSE,
    IN_EXTRACT_WINDOW,
    IS_ELEVATOR,
    POINTS,
)

RAW_ROWS = "SELECT * FROM service_requests"

SELECT_FIELDS = "SELECT * EXCLUDE (created_at, updated_at) FROM service_requests"

FILTER_BETWEEN = f"SELECT * FROM service_requests WHERE {IN_EXTRACT_WINDOW}"

FILTER_ONE_OF = (
    "SELECT * FROM service_requests WHERE lower(complaint_type) = 'elevator'"
)

FILTER_CONTAINS = f"SELECT * FROM service_requests WHERE {IS_ELEVATOR}"

FILTER_YEAR = "SELECT * FROM service_requests WHERE year(created_date) = 2024"

LOWERCASE_VALUES = (
    "SELECT * REPLACE (lower(complaint_type) AS complaint_type) FROM service_requests"
)

ADD_CLOSED_IN_DAYS = (
    f"SELECT *, {DAYS_TO_CLOSE} AS closed_in_days FROM service_requests"
)

NEWEST_FIRST = "SELECT * FROM service_requests ORDER BY created_date DESC NULLS FIRST"

GEO_POINTS = f"SELECT * FROM {POINTS}"
