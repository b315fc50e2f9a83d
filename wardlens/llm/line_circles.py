"""Generate candidate pairs from blocks of lines that share shingles, without enumerating all pairs.

A block (the ``circle`` column) holds the lines of all buckets with the same leader. Two kinds of block grow with the
corpus. A near-duplicate cluster needs only enough edges to be connected, so its lines are compared with a sample before
all pairs are tried. A dense block of unrelated lines that quote the same phrase has no matches to find, so it is split
on the lines' remaining shingles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    col,
    concat,
    contains,
    explode,
    greatest,
    length,
    lit,
    nvl2,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlens.llm.line_passages import (
    SEARCHED_ROWS,
    is_candidate_pair,
    bottom_k_hashes,
    word_shingles,
)
from wardlens.operators.joins import (
    bulky_join,
    lookup_join,
    estimate_total_bytes,
    prefilter_by_keys,
)
from wardlens.session import get_target_parallelism
from wardlens.workspace import materialize, materialize_and_clean_shuffle

# A block is dense if more than this many lines are outside its largest component and have a candidate in another one.
DENSE_BLOCK_THRESHOLD = 16

# Unrelated prose differs in about three of four characters. Assume a lower rate, and ignore the start of each span,
# because one or two edits can change all the shingles that begin there.
_EDITS_PER_CHAR, _FORGIVEN_CHARS = 2 / 3, 24

_MEMBER_COLUMNS = ["line", "length", "sample"]


def leader_pairs(blocks: DataFrame, similarity: float) -> DataFrame:
    """Return the candidate pairs ``a``, ``b`` where ``b`` is a block leader."""
    leaders = blocks.filter(col("line") == col("leader"))
    pairs = _candidate_pairs(blocks, leaders, _MEMBER_COLUMNS, similarity, bulky_join)
    return pairs.select(col("one.line").alias("a"), col("other.line").alias("b"))


def get_unresolved_blocks(blocks: DataFrame, components: DataFrame) -> DataFrame:
    """Return the materialized rows of blocks that still span multiple connected components.

    Each row gets its ``component`` and its block's statistics: the number of ``rows``, the ``largest`` component, and
    the number of lines outside that component (``outsiders``).
    """
    blocks = blocks.drop("component", "rows", "largest", "outsiders")
    members = blocks.join(components.select("line", "component").hint("merge"), "line")
    total = F.sum("count")
    largest = F.max(struct("count", "component"))
    aggs = [
        total.alias("rows"),
        largest["component"].alias("largest"),
        (total - largest["count"]).alias("outsiders"),
    ]
    block_stats = (
        members.groupBy("circle", "component").count().groupBy("circle").agg(*aggs)
    )
    block_stats = materialize_and_clean_shuffle(
        block_stats.filter(col("outsiders") > 0)
    )
    return materialize_and_clean_shuffle(lookup_join(members, block_stats, ["circle"]))


def with_texts(df: DataFrame, texts: DataFrame, *line_cols: str) -> DataFrame:
    """Add ``text_<col>`` to materialized ``df`` for each of ``line_cols``. Unreferenced texts need not be shuffled."""
    line_ids = materialize(
        df.select(explode(array(*line_cols)).alias("line")).distinct()
    )
    texts = prefilter_by_keys(texts, line_ids)
    text_bytes = estimate_total_bytes(texts)
    for line_col in line_cols:
        df = bulky_join(
            df, texts.toDF(line_col, f"text_{line_col}"), [line_col], text_bytes
        )
    return df


def split_dense_blocks(
    blocks: DataFrame, components: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Return the unresolved ``blocks``, with each dense block replaced by smaller sub-blocks.

    Lines in a dense block are regrouped by each of the bottom-k hashes of their shingles that the leader lacks. Lines
    that are mostly the leader's text may be similar without sharing anything else, so they also share one sub-block.

    A pair is therefore separated only if the leader contains all of its shared sampled shingles, and one of its lines
    has too much other text to be similar on those shingles alone.
    """
    dense_block_ids = materialize(_find_dense_blocks(blocks, similarity))
    if dense_block_ids.isEmpty():
        return blocks
    members = lookup_join(blocks, dense_block_ids, ["circle"], "left_semi").select(
        "circle", "leader", *_MEMBER_COLUMNS
    )
    members = materialize(
        members.repartition(get_target_parallelism(blocks.sparkSession), "line")
    )
    members = with_texts(members, texts, "leader", "line").withColumnRenamed(
        "text_line", "text"
    )
    # Pad the leader's text because a line's last shingles end in a space.
    members = members.withColumn("leader_text", concat("text_leader", lit(" ")))

    def null_if_in_leader(shingle: Column) -> Column:
        return when(~contains("leader_text", shingle), shingle)

    members = members.withColumn(
        "own", transform(word_shingles(col("text")), null_if_in_leader)
    )
    near_leader = _estimate_unshared_edits(col("text"), col("own")) <= (
        1 - similarity
    ) * col("length")
    keys = concat(
        bottom_k_hashes(array_compact("own")),
        array_repeat(lit(0), col("stays").cast("int")),
    )
    members = members.withColumn("stays", near_leader).select(
        "circle", *_MEMBER_COLUMNS, "stays", keys.alias("parts")
    )
    members = materialize_and_clean_shuffle(members)

    # Splitting saves no work if nearly all lines would share a sub-block, as in a near-duplicate cluster.
    dense_block_ids = materialize(_find_large_blocks(members.filter(~col("stays"))))
    sub_blocks = lookup_join(
        members, dense_block_ids, ["circle"], "left_semi"
    ).withColumn("part", explode("parts"))
    sub_blocks = get_unresolved_blocks(
        sub_blocks.select(xxhash64("circle", "part").alias("circle"), *_MEMBER_COLUMNS),
        components,
    )
    return sub_blocks.unionByName(
        lookup_join(blocks, dense_block_ids, ["circle"], "left_anti").select(
            sub_blocks.columns
        )
    )


def should_sample(sample_size: int) -> Column:
    """Check whether an unresolved block exceeds ``sample_size`` by enough to justify an extra sampling pass."""
    return col("rows") > 4 * sample_size


def pairs_within_blocks(
    blocks: DataFrame, sample_size: int, similarity: float
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` in unresolved ``blocks``, with differing ``component_a`` and ``component_b``.

    Where ``should_sample`` is true, each line is compared with about ``sample_size`` others. Other blocks return all
    such pairs.
    """
    outside_largest = blocks.filter(col("component") != col("largest"))
    # Line ids are hashes. Taking the lowest makes overlapping blocks sample the same lines and produce the same pairs.
    sampled = blocks.filter(
        ~should_sample(sample_size)
        | (col("line") / 2.0**64 + 0.5 <= sample_size / col("rows"))
    )
    pairs = _candidate_pairs(
        outside_largest,
        sampled,
        [*_MEMBER_COLUMNS, "component", "largest"],
        similarity,
        lookup_join,
    )
    is_canonical = (col("other.component") == col("other.largest")) | (
        col("one.component") < col("other.component")
    )
    canonical_pairs = pairs.filter(is_canonical).select(
        "one.line", "other.line", "one.component", "other.component"
    )
    return canonical_pairs.toDF("a", "b", "component_a", "component_b")


def _find_dense_blocks(blocks: DataFrame, similarity: float) -> DataFrame:
    """Return the ids of blocks that are dense, or have too many lines outside their largest component to check."""
    large_blocks = blocks.filter(
        col("by_words") & (col("outsiders") > DENSE_BLOCK_THRESHOLD)
    )
    is_searchable = col("outsiders") <= SEARCHED_ROWS
    left_df, right_df = (
        large_blocks.filter(is_searchable).select(struct("*").alias(side))
        for side in ("one", "other")
    )
    left, right = col("one"), col("other")
    is_cross_component = (left["component"] != left["largest"]) & (
        left["component"] != right["component"]
    )
    join_condition = (
        (left["circle"] == right["circle"])
        & is_cross_component
        & is_candidate_pair(left, right, similarity)
    )
    dense_block_ids = _find_large_blocks(
        left_df.join(right_df, join_condition, "left_semi").select("one.circle")
    )
    return dense_block_ids.union(
        large_blocks.filter(~is_searchable).select("circle").distinct()
    )


def _find_large_blocks(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("circle")
        .count()
        .filter(col("count") > DENSE_BLOCK_THRESHOLD)
        .select("circle")
    )


def _candidate_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    fields: list[str],
    similarity: float,
    join_fn: Callable,
) -> DataFrame:
    left_df = left_df.select("circle", struct(*fields).alias("one"))
    right_df = right_df.select("circle", struct(*fields).alias("other"))
    return join_fn(left_df, right_df, ["circle"]).filter(
        is_candidate_pair(col("one"), col("other"), similarity)
    )


def _estimate_unshared_edits(text: Column, unshared_shingles: Column) -> Column:
    """Conservatively estimate the edits needed to turn the words that start unshared shingles into unrelated text."""
    masked = zip_with(
        split(text, " "),
        unshared_shingles,
        lambda word, shingle: nvl2(shingle, word, lit("\n")),
    )

    def add_span_length(acc: Column, span: Column) -> Column:
        return acc + greatest(length(span) - _FORGIVEN_CHARS, lit(0))

    return _EDITS_PER_CHAR * aggregate(
        split(array_join(masked, " "), "\n"), lit(0), add_span_length
    )
