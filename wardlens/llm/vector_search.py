"""Exact top-k maximum inner product search using cover trees over blocks of query and data vectors."""

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from wardlens.llm.cover_tree import CoverTree, DualTreeSearch
from wardlens.llm.tasks import prepare_executors
from wardlens.operators.ranking import top_per_group
from wardlens.workspace import materialize


def quantise_embeddings(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantising each component of ``embedding`` as ``floor(scale * x)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    all_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings_df.filter(col("vec_id").isNotNull() & all_finite)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_inner_products(
    queries_df: DataFrame, data_df: DataFrame, k: int = 5, block_values: int = 1 << 22
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top matches per query in ``data_df``.

    Both inputs use the output schema of ``quantise_embeddings``; other columns are ignored. Each is hash-partitioned
    into blocks of up to about ``block_values`` components, and each block is indexed once. A dual-tree search runs on
    every pair of query and data blocks, and the results are merged. Nothing is broadcast, and each search holds two
    blocks in memory. Each block is replicated once per block on the other side, so larger blocks reduce shuffle
    volume as well as improving pruning.

    Ties go to the smaller ``vec_id``. Rows with the query's own id are excluded. Duplicate data rows are separate
    candidates, queries are deduplicated, and different queries sharing an id are ranked together. Shorter vectors are
    zero-padded. Empty input returns no rows. An error is raised if scores could overflow 64 bits.
    """
    if k < 1 or block_values < 1:
        raise ValueError("k and block_values must be positive")
    prepare_executors(data_df.sparkSession)
    capped_counts_df = data_df.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("copies")
    )
    candidates_df = capped_counts_df.select(
        "vec_id", "vector", explode(sequence(lit(1), "copies"))
    ).select("vec_id", "vector")
    query_trees_df, num_query_blocks = _build_cover_trees(
        queries_df.select("vec_id", "vector").distinct(), block_values, 1
    )
    data_trees_df, num_data_blocks = _build_cover_trees(
        candidates_df,
        block_values,
        data_df.sparkSession.sparkContext.defaultParallelism,
    )

    def replicate_trees(
        trees_df: DataFrame, side: str, other_side: str, num_other_blocks: int
    ) -> DataFrame:
        other_block = explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(
            f"{other_side}_block"
        )
        return trees_df.select(
            col("block").alias(f"{side}_block"),
            other_block,
            col("tree").alias(f"{side}_tree"),
        )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_pair in zip(batch["query_tree"], batch["data_tree"]):
                matches = list(
                    DualTreeSearch(
                        *(pickle.loads(tree.as_py()) for tree in tree_pair), k
                    ).results()
                )
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*matches))),
                    names=["query_id", "vec_id", "score"],
                )

    block_pairs_df = replicate_trees(
        query_trees_df, "query", "data", num_data_blocks
    ).hint("merge")
    block_pairs_df = block_pairs_df.join(
        replicate_trees(data_trees_df, "data", "query", num_query_blocks),
        ["query_block", "data_block"],
    )
    matches_df = block_pairs_df.select("query_tree", "data_tree").mapInArrow(
        search_block_pairs, "query_id long, vec_id long, score long"
    )
    ranked_df = top_per_group(matches_df, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _build_cover_trees(
    vectors_df: DataFrame, block_values: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one serialised cover tree per ``block``, and the number of blocks."""
    vectors_df = materialize(vectors_df)
    total_values = vectors_df.agg(F.sum(size("vector") + 1)).first()[0] or 0
    num_blocks = max(min_blocks, math.ceil(total_values / block_values))
    bucketed_df = vectors_df.withColumn(
        "block", pmod(xxhash64("vec_id", "vector"), num_blocks).cast("int")
    )
    return (
        bucketed_df.groupBy("block").applyInArrow(_index, "block int, tree binary"),
        num_blocks,
    )


def _index(block: pa.Table) -> pa.Table:
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), lengths.max()), np.int64)
    points[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    tree = CoverTree(block["vec_id"].to_numpy(), points)
    return pa.table({"block": block["block"][:1], "tree": [pickle.dumps(tree)]})
