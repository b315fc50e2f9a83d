"""Uniform random shuffle into exact-size shards using a hypergeometric communication matrix (Gustedt, 2003)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from wardlens.llm.rows import unwrap_rows, wrap_rows
from wardlens.operators.joins import lookup_join, estimate_total_bytes
from wardlens.workspace import materialize

# Approximate number of segments per input partition. Shards are permuted by segment so no task holds a whole shard.
_SEGMENTS_PER_PARTITION = 8

# Number of bisection levels between repartitions while sampling the communication matrix.
_HALVINGS_PER_STAGE = 2


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, stored: bool = False
) -> DataFrame:
    """Shuffle rows uniformly at random, adding ``shard`` and ``slot`` (a contiguous 0-based index within each shard).

    Shard sizes differ by at most one row, with extra rows going to the lower-numbered shards. A communication matrix
    specifies how many rows each input partition sends to each shard. Each partition permutes its rows and assigns
    them to shards according to the matrix; after a single exchange, each shard permutes the rows it received.
    Randomness comes from hashing ``seed`` with row positions, so task retries are deterministic.

    The input is counted before it is shuffled and must be partitioned identically in both passes. It is therefore
    checkpointed, unless ``stored`` indicates that it is read directly from files.

    Assignment is independent of row contents: nulls and long texts get no special handling, and duplicates are
    assigned separately. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    wrapped_df = wrap_rows(df) if stored else materialize(wrap_rows(df))
    matrix_df = communication_matrix(
        wrapped_df.groupBy(spark_partition_id().alias("source")).count(),
        num_shards,
        seed,
    )
    bounds_df = matrix_df.select(
        "source", _cumulative_sums(col("counts")).alias("ends")
    )
    bounds_bytes = estimate_total_bytes(bounds_df)
    num_segments = max(
        1, math.ceil(matrix_df.count() * _SEGMENTS_PER_PARTITION / num_shards)
    )

    def assign_shards(ordered_df: DataFrame) -> DataFrame:
        """Assign each row a shard, a segment and a random sort key based only on its position."""
        indexed_df = ordered_df.withColumns(
            {"source": spark_partition_id(), "id": monotonically_increasing_id()}
        )
        row_index = col("id") - shiftleft(col("source").cast("long"), 33)
        sort_key = xxhash64(lit(seed), lit("arrival"), "id")
        return lookup_join(
            indexed_df, bounds_df, ["source"], "left", bounds_bytes
        ).withColumns(
            {
                "shard": _find_shard(row_index, col("ends"), num_shards),
                "segment": pmod(sort_key, num_segments),
                "order": sort_key,
            }
        )

    segment_counts_df = (
        assign_shards(wrapped_df.select()).groupBy("shard", "segment").count()
    )
    segment_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("segment")
    ) - col("count")
    offsets_df = materialize(
        segment_counts_df.select("shard", "segment", segment_offset.alias("first_slot"))
    )

    source_sort_key = xxhash64(
        lit(seed), lit("departure"), monotonically_increasing_id()
    )
    permuted_df = (
        wrapped_df.withColumn("departure", source_sort_key)
        .sortWithinPartitions("departure")
        .drop("departure")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "segment").orderBy("order")
    )
    shuffled_df = lookup_join(
        assign_shards(permuted_df).withColumn("place", row_number),
        offsets_df,
        ["shard", "segment"],
        "left",
    )
    return unwrap_rows(
        shuffled_df.withColumn("slot", col("first_slot") + col("place") - 1),
        ["shard", "slot"],
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``shuffle_into_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Each file is sorted by ``slot``.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def communication_matrix(
    partition_counts_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Split the row ``count`` of each ``source`` partition into randomly sampled per-shard ``counts``.

    The source partitions are bisected recursively. At each level, the first half samples from the shard quotas
    without replacement and the second half gets the remainder, matching the distribution of a uniform permutation.
    """
    summary_df = partition_counts_df.agg(
        sort_array(collect_list(struct("source", "count"))).alias("sources"),
        F.sum("count").alias("total"),
    )
    quotas = expr(
        f"transform(sequence(1, {num_shards}), shard -> (total + {num_shards} - shard) div {num_shards})"
    )
    groups_df = materialize(
        summary_df.filter(col("total") > 0).select("sources", quotas.alias("counts"))
    )
    num_sources = groups_df.agg(F.max(size("sources"))).first()[0] or 1

    sources = col("sources")
    counts = col("counts")
    midpoint = shiftright(size("sources"), 1)
    first_half = F.slice(sources, 1, midpoint)
    second_half = F.slice(sources, midpoint + 1, size(sources))
    group_seed = xxhash64(lit(seed), sources[0]["source"], size(sources))
    sampled_counts = _draw_without_replacement(
        counts, _array_sum(first_half["count"]), group_seed
    )
    remaining_counts = zip_with(counts, "drawn", lambda quota, sampled: quota - sampled)
    halves = array(
        struct(first_half.alias("sources"), col("drawn").alias("counts")),
        struct(second_half.alias("sources"), remaining_counts.alias("counts")),
    )
    parallelism = partition_counts_df.sparkSession.sparkContext.defaultParallelism
    for level in range(1, (num_sources - 1).bit_length() + 1):
        groups_df = (
            groups_df.withColumn("drawn", sampled_counts)
            .select(inline(halves))
            .filter(size(sources) > 0)
        )
        if level % _HALVINGS_PER_STAGE == 0:
            groups_df = groups_df.repartition(
                min(2 ** (level + 1), parallelism), sources[0]["source"]
            )
    return materialize(groups_df.select(sources[0]["source"].alias("source"), "counts"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement from a ``population`` containing ``successes``.

    Uses the Gumbel-max trick: add noise hashed from ``seed`` to each count's log-probability and take the argmax.
    Counts over ten standard deviations from the mean are skipped, as 52 bits of noise could never select them.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    denominator = greatest(population * (population - 1.0), lit(1))
    variance = mean * (population - successes) * (population - draws) / denominator
    radius = 10 * sqrt(variance) + 30
    lower_bound = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper_bound = least(draws, successes, ceil(mean + radius))

    def update_argmax(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        score = acc["weight"] - log(-log(uniform))
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        return struct(
            (acc["weight"] + log(pmf_ratio)).alias("weight"),
            greatest(acc["score"], score).alias("score"),
            when(score > acc["score"], count).otherwise(acc["count"]).alias("count"),
        )

    initial = struct(
        lit(0.0).alias("weight"),
        lit(-math.inf).alias("score"),
        lower_bound.alias("count"),
    )
    return aggregate(sequence(lower_bound, upper_bound), initial, update_argmax)[
        "count"
    ]


def _draw_without_replacement(quotas: Column, draws: Column, seed: Column) -> Column:
    """Sample multivariate hypergeometric counts, with one draw per quota from the remaining population."""

    def sample_quota(acc: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            return struct(
                (acc["places"] - quota).alias("places"),
                (acc["draws"] - count).alias("draws"),
                array_append(acc["taken"], count).alias("taken"),
            )

        sampled_count = sample_hypergeometric(
            acc["places"], quota, acc["draws"], xxhash64(seed, size(acc["taken"]))
        )
        return transform(array(sampled_count), update_state)[0]

    initial = struct(
        _array_sum(quotas).alias("places"),
        draws.alias("draws"),
        array().cast("array<long>").alias("taken"),
    )
    return aggregate(quotas, initial, sample_quota)["taken"]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _cumulative_sums(values: Column) -> Column:
    def append_running_total(acc: Column, x: Column) -> Column:
        return array_append(acc, coalesce(try_element_at(acc, lit(-1)), lit(0)) + x)

    return aggregate(values, array().cast("array<long>"), append_running_total)


def _find_shard(row_index: Column, bounds: Column, num_shards: int) -> Column:
    """Binary-search the exclusive upper ``bounds`` for the shard containing ``row_index``. Raise if out of range."""
    strides = lit([1 << power for power in reversed(range(num_shards.bit_length()))])
    shard_index = aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(bounds, acc + stride - 1) <= row_index, acc + stride
        ).otherwise(acc),
    )
    partitioning_error = raise_error(
        "the input's partitions changed after they were counted; do not pass stored=True"
    )
    return when(row_index < element_at(bounds, -1), shard_index).otherwise(
        partitioning_error
    )
