"""DuckDB SQL fragments shared across jobs. All assume the default ``Study``."""

IS_ELEVATOR = "contains(lower(complaint_type), 'elevator')"

HAS_COORDINATES = "coalesce(isfinite(latitude) AND isfinite(longitude), false)"

DAYS_TO_CLOSE = "(closed_date::DATE - created_date::DATE)::INTEGER"

IN_EXTRACT_WINDOW = "created_date BETWEEN TIMESTAMP '2024-01-01 09:42:31' AND TIMESTAMP '2024-12-31 09:42:31'"

CELL_BINS = "round(latitude * 1000) / 1000 AS lat_bin, round(longitude * 1000) / 1000 AS lon_bin"

HALF_EVEN_CELL_BINS = "round_even(latitude * 1000, 0) / 1000 AS lat_bin, round_even(longitude * 1000, 0) / 1000 AS lon_bin"


def build_clean_sql(table: str) -> str:
    """Build a subquery that selects the cleaned rows of a requests table."""
    return f"""(
    SELECT * REPLACE (lower(complaint_type) AS complaint_type), {DAYS_TO_CLOSE} AS closed_in_days
    FROM {table} WHERE year(created_date) = 2024 AND {IS_ELEVATOR})"""


def miles(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Build a SQL expression for the haversine distance between two points, in miles."""
    return f"""(2 * 3958.7613 * asin(sqrt(least(1,
        pow(sin(radians({lat} - {other_lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({lon} - {other_lon}) / 2), 2)))))"""


def hours(start: str, end: str) -> str:
    """Build a SQL expression for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def percentage(numerator: str, denominator: str) -> str:
    """Build a SQL expression for a percentage rounded to two decimal places."""
    return f"round({numerator} * 10000 / {denominator}) / 100"


CLEAN = build_clean_sql("service_requests")

POINTS = f"""(
    SELECT latitude, longitude FROM {CLEAN}
    WHERE complaint_type = 'elevator' AND upper(borough) = 'MANHATTAN' AND {HAS_COORDINATES})"""

DENSEST_CELL = f"""(
    SELECT {CELL_BINS}, count(*) AS complaints_in_bin, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
    FROM {POINTS} GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 1)"""

NORMALIZED_HISTORY = """(
    SELECT * REPLACE (upper(borough) AS borough, lower(complaint_type) AS complaint_type) FROM request_history)"""

LOCATED_HISTORY = f"(SELECT * FROM {NORMALIZED_HISTORY} WHERE {HAS_COORDINATES})"

SERVICE_AREAS = f"""(
    SELECT site_id, latitude AS site_lat, longitude AS site_lon, coalesce(radius_miles, 1) AS radius
    FROM candidate_sites WHERE {HAS_COORDINATES})"""

MILES_TO_SITE = miles("latitude", "longitude", "site_lat", "site_lon")
