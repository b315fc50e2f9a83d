"""Bucket fingerprints for Hamming-distance search, splitting oversized buckets."""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    from_json,
    lit,
    posexplode,
    xxhash64,
)

from wardlens.operators.joins import lookup_join
from wardlens.workspace import materialize, materialize_and_clean_shuffle

# Buckets with more fingerprints than this are split again. Affects performance only, not the result.
BUCKET_ROWS = 512


def split_bits(mask: int, parts: int) -> list[int]:
    """Split the set bits of ``mask`` into ``parts`` masks of consecutive bits and near-equal size."""
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [
        sum(bits[part * len(bits) // parts : (part + 1) * len(bits) // parts])
        for part in range(parts)
    ]


def pigeonhole_buckets(
    fingerprints: DataFrame, num_bits: int, max_distance: int
) -> DataFrame:
    """Return ``block``, ``bucket`` and ``fingerprint`` rows for a materialized table of distinct fingerprints.

    The ``num_bits`` bits are split into ``max_distance + 1`` blocks. By the pigeonhole principle, two fingerprints
    within that distance match on at least one whole block, and they share a bucket for each matching block.

    Oversized buckets are split the same way: their members match on the bits masked so far, so a close pair also
    matches on one of ``max_distance + 1`` parts of the remaining bits. Keys therefore grow only where the corpus size
    or a large cluster of near-duplicates requires it, and no pair is missed.
    """
    if not 0 <= max_distance < num_bits:
        raise ValueError(f"max_distance must be from 0 to {num_bits - 1}")
    full_mask = (1 << num_bits) - 1
    parts = max_distance + 1
    block_masks = array(
        *[
            lit(_to_signed_int64(mask)).cast("long")
            for mask in split_bits(full_mask, parts)
        ]
    )
    bucket = xxhash64("block", "mask", col("fingerprint").bitwiseAND(col("mask")))
    is_splittable = num_bits - bit_count("mask") >= parts

    finalized_dfs = []
    entries = fingerprints.select(
        "fingerprint", posexplode(block_masks).alias("block", "mask")
    )
    while True:
        entries = entries.withColumn("bucket", bucket)
        bucket_sizes = entries.filter(is_splittable).groupBy("bucket").count()
        oversized = materialize_and_clean_shuffle(
            bucket_sizes.filter(col("count") > BUCKET_ROWS).select("bucket")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, entries).select(
                "block", "bucket", "fingerprint"
            )
        finalized_dfs.append(lookup_join(entries, oversized, ["bucket"], "left_anti"))
        entries_to_split = materialize(
            lookup_join(entries, oversized, ["bucket"], "left_semi").drop("bucket")
        )
        # Masks depend only on the bit width and distance, so there are few to collect regardless of corpus size.
        refinements = {
            mask: [
                _to_signed_int64(mask & full_mask | part)
                for part in split_bits(full_mask & ~mask, parts)
            ]
            for (mask,) in entries_to_split.select("mask").distinct().collect()
        }
        new_masks = from_json(lit(json.dumps(refinements)), "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        entries = entries_to_split.select(
            "fingerprint", "block", explode(new_masks).alias("mask")
        )


def _to_signed_int64(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask
