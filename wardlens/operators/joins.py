"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wardlens.functions.columns import quoted
from wardlens.literals import create_arrow_df

# A lookup table is broadcast only if its estimated size is below this threshold.
BROADCAST_BYTES = 64 * 1024 * 1024

# Stricter broadcast threshold for a lookup table that is large relative to the fact table.
TINY_BYTES = 1024 * 1024

# Keys with more rows than this are salted to spread them across tasks.
ROWS_PER_TASK = 250_000

# Maximum number of keys to salt. Keys beyond this limit stay unsalted; each holds under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

_VARYING_SIZE = (StringType, BinaryType, ArrayType, MapType, StructType)

_BROADCAST_SHARES = ContextVar("broadcast_shares", default=1)


@contextmanager
def sharing_broadcasts(shares: int) -> Iterator[None]:
    """Set the broadcast threshold to ``BROADCAST_BYTES // shares`` for joins defined in this context.

    The driver builds each broadcast and retains it until garbage collection, so they accumulate during a long job.
    """
    token = _BROADCAST_SHARES.set(shares)
    try:
        yield
    finally:
        _BROADCAST_SHARES.reset(token)


def broadcast_limit() -> int:
    """Return the current broadcast threshold in bytes. Lookup tables at or above it use a shuffle join."""
    return BROADCAST_BYTES // _BROADCAST_SHARES.get()


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's size in a hash table, in bytes."""
    var_size_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _VARYING_SIZE)
    ]
    terms = [
        f"{32 + 16 * len(df.columns)}L",
        *(f"2L * coalesce(octet_length(string({name})), 0)" for name in var_size_cols),
    ]
    return expr(" + ".join(terms))


def estimate_total_bytes(df: DataFrame) -> int:
    """Sum ``estimate_row_bytes`` over all rows. Triggers one Spark job."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def semi_join_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that match ``keys``, without shuffling the table if the key set is small."""
    keys = keys.distinct()
    return lookup_join(table, keys, keys.columns, "left_semi")


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop unmatched rows from ``table`` before a join, but only if ``keys`` is small enough to broadcast."""
    if estimate_total_bytes(keys) < broadcast_limit():
        return table.join(broadcast(keys), keys.columns, "left_semi")
    return table


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, using a broadcast join if the lookup is small and ``skew_join`` otherwise.

    Estimating the lookup size triggers one Spark job, unless ``lookup_bytes`` provides an upper bound.
    """
    if (
        estimate_total_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) < broadcast_limit():
        return facts.join(broadcast(lookup), list(on), how)
    return skew_join(facts, lookup, on, how)


def bulky_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Inner join ``facts`` to a lookup of comparable size, broadcasting only below ``TINY_BYTES``.

    Broadcasting a larger one would save little shuffle and put memory pressure on the driver.
    """
    size_bytes = estimate_total_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if size_bytes < TINY_BYTES:
        return lookup_join(facts, lookup, on, lookup_bytes=size_bytes)
    return skew_join(facts, lookup.hint("merge"), on)


def shuffle_hash_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], lookup_rows: int
) -> DataFrame:
    """Inner join ``facts`` to an unskewed lookup of at most ``lookup_rows`` rows, preferring a shuffle hash join.

    Each task holds only its lookup partition in memory and streams the fact rows, even for a hot key. The hash table
    cannot spill, so this falls back to a sort-merge join if the lookup partitions may be large.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = (
        "shuffle_hash" if lookup_rows <= num_partitions * ROWS_PER_TASK else "merge"
    )
    return facts.join(lookup.hint(join_hint), list(on))


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``facts`` to spread them across tasks.

    Counting the keys triggers one Spark job, so ``facts`` should be cheap to compute or materialized. Lookup rows for
    a hot key are replicated once per salt value. The salt is derived from the input partition ID, so it can spread
    even exact duplicates and is stable across task retries.
    """
    key_hash = xxhash64(*on).alias("_key_hash")
    hot_key_counts = (
        facts.groupBy(key_hash).count().filter(col("count") > ROWS_PER_TASK)
    )
    hot_keys = hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    if not hot_keys:
        return facts.join(lookup, list(on), how)

    salt_counts = [
        (hash_value, math.ceil(row_count / ROWS_PER_TASK))
        for hash_value, row_count in hot_keys
    ]
    salt_counts_df = broadcast(
        create_arrow_df(facts.sparkSession, salt_counts, "_key_hash long, _slices int")
    )
    num_salts = coalesce("_slices", lit(1))
    lookup_hash = xxhash64(
        *[col(key).cast(facts.schema[key].dataType) for key in on]
    ).alias("_key_hash")
    salted_facts = (
        facts.select("*", key_hash, spark_partition_id().alias("_slice"))
        .join(salt_counts_df, "_key_hash", "left")
        .withColumn("_slice", col("_slice") % num_salts)
    )
    replicated_lookup = (
        lookup.select("*", lookup_hash)
        .join(salt_counts_df, "_key_hash", "left")
        .withColumn("_slice", explode(sequence(lit(0), num_salts - 1)))
    )
    temp_cols = ["_key_hash", "_slices"]
    return (
        salted_facts.drop(*temp_cols)
        .join(replicated_lookup.drop(*temp_cols), [*on, "_slice"], how)
        .drop("_slice")
    )
