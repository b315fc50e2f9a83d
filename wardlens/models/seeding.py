"""Multi-start k-means++ initialization.

A single run of Lloyd's algorithm often converges to a poor local optimum, especially when a few points carry most of
the weight. Multiple starts are therefore evaluated over all rows at once, using the start ID as an extra grouping key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardlens.literals import create_arrow_df

_NUM_STARTS = 32

# Starts are compared after this many iterations. Only the best one needs to run to convergence.
_NUM_ITERATIONS = 4


def select_best_initialization(
    points: DataFrame,
    weight: Column,
    k: int,
    assign_clusters: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the cluster ID ``group`` (0 to ``k - 1``) from the best k-means++ start. ``points`` must not be empty.

    ``assign_clusters`` takes points with a ``start`` and a ``group``. It must return every point once per start, with
    the ``group`` of the nearest centroid and the ``squared`` distance to that centroid.
    """
    schema = f"{points.schema.toDDL()}, start int, group int"
    assignments = points.select(
        "*", explode(sequence(lit(0), lit(_NUM_STARTS - 1))).alias("start")
    )
    assignments, seeds = assignments.withColumn("squared", lit(1.0)), []
    for cluster_id in range(k):
        # Weighted sampling with exponential keys: selection probability is proportional to weight * squared distance.
        uniform = (
            pmod(xxhash64(*points.columns, "start", lit(cluster_id)), 2**52) + 0.5
        ) / 2**52
        sampled_point = max_by(
            struct(*points.columns), weight * col("squared") / -log(uniform)
        )
        seeds += [
            (*point, start, cluster_id)
            for start, point in assignments.groupBy("start")
            .agg(sampled_point)
            .collect()
        ]
        assignments = assign_clusters(
            create_arrow_df(points.sparkSession, seeds, schema)
        )
    for _ in range(_NUM_ITERATIONS):
        assignments = assign_clusters(assignments)
    costs = (
        assignments.groupBy("start")
        .agg(F.sum(weight * col("squared")).cast("float"))
        .collect()
    )
    _, best_start = min((cost, start) for start, cost in costs)
    return assignments.filter(col("start") == best_start).select(
        *points.columns, "group"
    )
