"""Market segmentation using k-means on each ZIP code's distribution of complaint types.

Profiles and centroids are kept in long format, one row per type, to scale to many ZIP codes and many types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardlens.functions.numbers import sum_if
from wardlens.models.seeding import select_best_initialization
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import global_aggregate
from wardlens.workspace import materialize

# Floating-point tolerance for comparing squared distances.
_EPSILON = 1e-14

# An area is reassigned only if another centroid is closer by this fraction of the distance. Profiles are at most
# sqrt(2) apart, so the assigned centroid is never more than 0.003 farther away than the nearest one.
_REASSIGNMENT_MARGIN = 0.002

# Moving a single area costs a full iteration, so it must reduce the squared error by this fraction.
_MIN_GAIN = 0.01

_ZIP_COL = "incident_zip"
_TYPE_COL = "complaint_type"


def build_demand_segments(
    requests: DataFrame, num_segments: int = 4, min_requests: int = 20
) -> DataFrame:
    """Return one row per ZIP code with enough ``requests``, with its ``segment`` and ``distance`` to the centroid.

    Segments are numbered by their lowest ZIP code. Iteration stops when no area is clearly closer to another centroid
    (Lloyd's criterion) and no single move would fill an empty segment or noticeably reduce the error (Hartigan's).
    """
    counts = materialize(
        requests.dropna(subset=[_ZIP_COL, _TYPE_COL])
        .groupBy(_ZIP_COL, _TYPE_COL)
        .count()
    )
    squared_norm = F.sum(F.pow("count", 2)) / F.pow(F.sum("count"), 2)
    totals = counts.groupBy(_ZIP_COL).agg(
        F.sum("count").alias("requests"), squared_norm.alias("length")
    )
    areas = materialize(totals.filter(col("requests") >= min_requests))
    if areas.isEmpty():
        return areas.select(
            _ZIP_COL, "requests", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    share = (col("count") / col("requests")).alias("share")
    profiles = materialize(
        counts.join(areas, _ZIP_COL).select(_ZIP_COL, "requests", _TYPE_COL, share)
    )

    assignments = select_best_initialization(
        areas.select(_ZIP_COL),
        lit(1),
        num_segments,
        lambda df: _assign_clusters_per_start(areas, profiles, df),
    )
    while True:
        cluster_stats = (
            assignments.groupBy("group")
            .agg(count("*").alias("size"), F.min(_ZIP_COL).alias("lowest"))
            .collect()
        )
        sizes = [
            sum(row.size for row in cluster_stats if row.group == cluster_id)
            for cluster_id in range(num_segments)
        ]
        assignments = materialize(_reassign_clusters(profiles, assignments, sizes))
        any_moved, cost, best_move = assignments.agg(
            F.max("moved"), F.sum(F.pow("distance", 2)), F.max("move")
        ).first()
        if any_moved:
            continue
        if best_move is None or best_move.gain <= _EPSILON + (
            _MIN_GAIN * cost if all(sizes) else 0
        ):
            break
        assignments = assignments.withColumn(
            "group",
            when(col(_ZIP_COL) == best_move[_ZIP_COL], best_move.target).otherwise(
                col("group")
            ),
        )

    sorted_cluster_ids = lit(
        [row.group for row in sorted(cluster_stats, key=lambda row: row.lowest)]
    )
    segment = array_position(sorted_cluster_ids, col("group")).cast("int")
    return assignments.select(
        _ZIP_COL, "requests", segment.alias("segment"), "distance"
    )


def _assign_clusters_per_start(
    areas: DataFrame, profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the nearest ``group`` in ``assignments`` and the ``squared`` distance to it, per area and ``start``.

    The squared distance between profile p and centroid c is expanded as ``|p|^2 + |c|^2 - 2 * dot(p, c)``.
    """
    cluster_keys = ["start", "group"]
    share = col("share")
    mean = col("mean")
    totals = (
        profiles.join(assignments, _ZIP_COL)
        .groupBy(*cluster_keys, _TYPE_COL)
        .agg(F.sum(share).alias("total"))
    )
    totals_with_size = totals.join(
        broadcast(assignments.groupBy(*cluster_keys).count()), cluster_keys
    )
    centroids = materialize(
        totals_with_size.select(
            *cluster_keys, _TYPE_COL, (col("total") / col("count")).alias("mean")
        )
    )

    squared_norms = centroids.groupBy(*cluster_keys).agg(
        F.sum(mean * mean).alias("term")
    )
    area_centroid_pairs = areas.select(
        _ZIP_COL,
        "length",
        inline(global_aggregate(squared_norms, collect_list(struct("*")))),
    )
    cross_terms = lookup_join(profiles, centroids, [_TYPE_COL]).select(
        _ZIP_COL, *cluster_keys, (-2 * share * mean).alias("term")
    )
    terms = cross_terms.union(
        area_centroid_pairs.select(_ZIP_COL, *cluster_keys, col("length") + col("term"))
    )
    sq_dists = terms.groupBy(_ZIP_COL, *cluster_keys).agg(
        greatest(F.round(F.sum("term"), 13), lit(0.0)).alias("squared")
    )
    nearest = sq_dists.groupBy(_ZIP_COL, "start").agg(
        F.min(struct("squared", "group")).alias("nearest")
    )
    return materialize(nearest.select(_ZIP_COL, "start", "nearest.*"))


def _reassign_clusters(
    profiles: DataFrame, assignments: DataFrame, sizes: list[int]
) -> DataFrame:
    """Assign each area to the ``group`` with the nearest centroid, returning its ``distance`` and a ``moved`` flag.

    ``move`` holds the area's best single-point (Hartigan) move, whose gain accounts for the shift in both centroids.
    """
    assignments = assignments.select(_ZIP_COL, col("group").alias("former"))
    area_distances = _squared_distances(profiles, assignments, sizes).join(
        assignments, _ZIP_COL, "left"
    )
    sq_dists = col("squared")
    current_cluster = col("former")
    min_sq_dist = array_min(sq_dists)
    current_sq_dist = sq_dists[current_cluster]
    current_size = lit(sizes)[current_cluster]
    is_unchanged = (
        current_sq_dist * (1 - _REASSIGNMENT_MARGIN) ** 2 <= min_sq_dist + _EPSILON
    ).eqNullSafe(True)
    assigned_sq_dist = when(is_unchanged, current_sq_dist).otherwise(min_sq_dist)
    removal_gain = coalesce(
        try_divide(current_sq_dist * current_size, current_size - 1), lit(0.0)
    )

    def score_move(cluster_id: int) -> Column:
        insertion_cost = (
            coalesce(sq_dists[cluster_id], lit(0.0))
            * sizes[cluster_id]
            / (sizes[cluster_id] + 1)
        )
        return when(
            current_cluster != cluster_id,
            struct(
                (removal_gain - insertion_cost).alias("gain"),
                _ZIP_COL,
                lit(cluster_id).alias("target"),
            ),
        )

    return area_distances.select(
        _ZIP_COL,
        "requests",
        when(is_unchanged, current_cluster)
        .otherwise(array_position(sq_dists, min_sq_dist).cast("int") - 1)
        .alias("group"),
        when(assigned_sq_dist > _EPSILON, sqrt(assigned_sq_dist))
        .otherwise(0.0)
        .alias("distance"),
        (~is_unchanged).alias("moved"),
        array_max(array(*map(score_move, range(len(sizes))))).alias("move"),
    )


def _squared_distances(
    profiles: DataFrame, assignments: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return each area's squared distances to all centroids as the array ``squared``, with null for empty clusters."""
    centroid_cols = [f"centre_{cluster_id}" for cluster_id in range(len(sizes))]
    means = [
        try_divide(sum_if(col("former") == cluster_id, "share"), lit(size))
        for cluster_id, size in enumerate(sizes)
    ]
    centroids = materialize(
        profiles.join(assignments, _ZIP_COL)
        .groupBy(_TYPE_COL)
        .agg(*means)
        .toDF(_TYPE_COL, *centroid_cols)
    )
    squared_norms = centroids.agg(
        *[F.sum(F.pow(name, 2)) for name in centroid_cols]
    ).first()
    share = col("share")
    sq_dists = [
        F.sum(share * (share - 2 * coalesce(name, lit(0.0)))) + squared_norm
        for name, squared_norm in zip(centroid_cols, squared_norms)
    ]
    by_area = lookup_join(profiles, centroids, [_TYPE_COL], "left").groupBy(
        _ZIP_COL, "requests"
    )
    return by_area.agg(array(*sq_dists).alias("squared"))
