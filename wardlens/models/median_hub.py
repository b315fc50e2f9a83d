"""Compute each borough's geometric median: the point that minimizes the mean distance to its requests.

All boroughs are solved together. Each iteration evaluates several candidates per borough in one aggregation over the
distinct locations and keeps the best. The candidates are the slow but reliable Weiszfeld step, Newton steps with
decreasing damping, and the location with the highest Weiszfeld weight, since one high-volume building is often the
median itself. A borough has converged once the gradient bounds any further improvement to within the tolerance.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from wardlens.functions.geo import EARTH_RADIUS_MILES, distance_miles
from wardlens.operators.grid import LOCATION, count_locations, filter_to_city_bounds
from wardlens.operators.joins import lookup_join, estimate_total_bytes
from wardlens.operators.ranking import top_per_group
from wardlens.settings import CityMap
from wardlens.workspace import materialize

HUB = ["hub_lat", "hub_lon"]

# Blend between Weiszfeld's conservative curvature and the true Hessian: 1 is a Weiszfeld step, 0 a pure Newton step.
_DAMPING_FACTORS = (1.0, 1 / 4, 1 / 16, 1 / 64, 1 / 512)

_MAX_ITERATIONS = 200


def find_median_hubs(
    requests: DataFrame, city: CityMap, tolerance: float = 0.001
) -> DataFrame:
    """Return each borough's in-bounds ``requests``, its hub, and ``avg_miles`` within ``tolerance`` of the optimum."""
    locations = materialize(
        count_locations(
            filter_to_city_bounds(requests.dropna(subset="borough"), city), ["borough"]
        )
    )
    centroid_sql = _hub_struct_sql(
        "sum(latitude * requests) / sum(requests)",
        "sum(longitude * requests) / sum(requests)",
    )
    busiest_sql = (
        f"max_by({_hub_struct_sql(*LOCATION)}, (requests, latitude, longitude))"
    )
    initial_candidates = locations.groupBy("borough").agg(
        expr(f"array({centroid_sql}, {busiest_sql}) AS trials"), expr("0D AS close")
    )
    pending = materialize(initial_candidates)
    converged = []
    max_lookup_bytes = estimate_total_bytes(pending) * len(_DAMPING_FACTORS)

    has_converged = col("possible_gain") <= tolerance / (1 + tolerance)
    candidates_sql = (
        f"array({', '.join(map(_newton_step_sql, _DAMPING_FACTORS))}, anchor) AS trials"
    )
    for _ in range(_MAX_ITERATIONS):
        distance_terms = _aggregate_distance_terms(
            lookup_join(locations, pending, ["borough"], lookup_bytes=max_lookup_bytes)
        )
        best = _add_convergence_metrics(
            materialize(top_per_group(distance_terms, ["borough"], ["miles", *HUB], 1))
        )
        converged.append(
            best.filter(has_converged).selectExpr(
                "borough", "requests", *HUB, "miles / requests AS avg_miles"
            )
        )
        pending = best.filter(~has_converged).selectExpr(
            "borough", candidates_sql, f"miles / requests * {tolerance / 4}D AS close"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, converged)
    raise RuntimeError(f"the hubs did not settle within {_MAX_ITERATIONS} passes")


def _aggregate_distance_terms(locations: DataFrame) -> DataFrame:
    """Aggregate the total distance, negative gradient and Hessian terms per borough and candidate point.

    Requests within ``close`` miles are treated as coincident with the point: they have no direction and penalize a move
    in any direction equally.
    """
    bearing_sql = """atan2(
        cos(radians(latitude)) * sin(radians(longitude - hub_lon)),
        sin(radians(latitude - hub_lat))
            + 2 * sin(radians(hub_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - hub_lon) / 2), 2))"""
    location_terms = (
        locations.selectExpr("*", "inline(array_distinct(trials))")
        .withColumns(
            {"miles": distance_miles(*LOCATION, *HUB), "bearing": expr(bearing_sql)}
        )
        .selectExpr(
            "*",
            "IF(miles > close, sin(bearing), 0) AS east",
            "IF(miles > close, cos(bearing), 0) AS north",
        )
        .withColumn("strength", try_divide("requests", "miles"))
    )
    agg_exprs = [
        "sum(requests) AS requests",
        "sum(requests * miles) AS miles",
        "sum(IF(miles > close, 0, requests)) AS close_requests",
        "sum(IF(miles > close, 0, requests * miles)) AS close_miles",
        "sum(requests * east) AS pull_east",
        "sum(requests * north) AS pull_north",
        "sum(strength * east * east) AS east_east",
        "sum(strength * east * north) AS east_north",
        "sum(strength * north * north) AS north_north",
        "max_by(latitude, strength) AS anchor_lat",
        "max_by(longitude, strength) AS anchor_lon",
    ]
    return location_terms.groupBy("borough", *HUB).agg(*map(expr, agg_exprs))


def _add_convergence_metrics(distance_terms: DataFrame) -> DataFrame:
    """Add ``slope``, the minimum subgradient norm, and ``possible_gain``, a bound on the relative optimality gap.

    The optimum is at most twice the mean distance away, so the gap is at most twice the slope per request, plus the
    error from treating nearby requests as coincident with the point.
    """
    return distance_terms.selectExpr(
        "*",
        "hypot(pull_east, pull_north) AS pull",
        "greatest(pull - close_requests, 0) AS slope",
        "2 * slope / requests + 2 * coalesce(try_divide(close_miles, miles), 0) AS possible_gain",
        f"{_hub_struct_sql('anchor_lat', 'anchor_lon')} AS anchor",
    )


def _newton_step_sql(damping: float) -> str:
    """Build SQL for the point after one damped Newton step, solving a 2x2 system and converting miles to degrees."""
    hessian_ee = f"(north_north + {damping}D * east_east)"
    hessian_nn = f"(east_east + {damping}D * north_north)"
    hessian_en = f"({damping - 1}D * east_north)"
    scale = f"degrees(slope / pull / ({hessian_ee} * {hessian_nn} - {hessian_en} * {hessian_en}) / {EARTH_RADIUS_MILES}D)"
    return _hub_struct_sql(
        f"hub_lat + {scale} * ({hessian_ee} * pull_north - {hessian_en} * pull_east)",
        f"hub_lon + {scale} * ({hessian_nn} * pull_east - {hessian_en} * pull_north) / cos(radians(hub_lat))",
    )


def _hub_struct_sql(lat: str, lon: str) -> str:
    return f"struct({lat} AS hub_lat, {lon} AS hub_lon)"
