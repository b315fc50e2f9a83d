"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, least, struct, xxhash64

from wardlens.operators.joins import lookup_join, estimate_total_bytes
from wardlens.workspace import materialize

# Target bytes of edge data per task, so that the partition count decreases as the graph shrinks.
TASK_BYTES = 16 * 1024 * 1024


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes`` that uniquely identifies each node's connected component.

    ``nodes`` must have a bigint column ``node``. ``edges`` is undirected, with bigint columns ``a`` and ``b``.

    Each iteration labels every node with the minimum hash among itself and its neighbours, then merges nodes with
    the same label. Hashing a single 64-bit value is a permutation, so there are no collisions. The graph shrinks by
    a constant factor per iteration regardless of its diameter, and no task has to hold an entire component.
    """
    a, b = col("a"), col("b")
    both_directions = array(struct(a, b), struct(b.alias("a"), a.alias("b")))
    edges = materialize(edges.filter(a != b).select(inline(both_directions)))
    levels = []
    # No table in an iteration has more rows than the edge table, so its size determines the strategy for every join.
    while edge_bytes := estimate_total_bytes(edges):
        edges = edges.coalesce(edge_bytes // TASK_BYTES + 1)
        labels = edges.groupBy("a").agg(F.min(least(xxhash64(a), xxhash64(b))))
        levels.append((labels.toDF("node", "merged"), edge_bytes))
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges,
                labels.toDF(endpoint, f"merged_{endpoint}"),
                [endpoint],
                lookup_bytes=edge_bytes,
            )
        edges = materialize(
            edges.select("merged_a", "merged_b")
            .toDF("a", "b")
            .filter(a != b)
            .distinct()
        )

    # Propagate labels from the smallest graph to the largest. Isolated nodes are rehashed once per skipped iteration.
    parent_labels = None
    parent_bytes = 0
    isolated_label = col("merged")
    for level, edge_bytes in [
        *reversed(levels),
        (nodes.withColumn("merged", col("node")), 0),
    ]:
        if parent_labels is None:
            level = level.withColumn("component", isolated_label)
        else:
            level = lookup_join(level, parent_labels, ["merged"], "left", parent_bytes)
            level = level.withColumn("component", coalesce("component", isolated_label))
        parent_labels = level.select(col("node").alias("merged"), "component")
        parent_bytes = edge_bytes
        isolated_label = xxhash64(isolated_label)
    return level.select(*nodes.columns, "component")
