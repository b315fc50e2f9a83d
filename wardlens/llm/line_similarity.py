"""Cluster near-duplicate lines using SimHash fingerprints, a bucketed self-join, passage overlap and edit distance."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.edit_distance import is_edit_similar
from wardlens.llm.hamming import pigeonhole_buckets
from wardlens.llm.line_circles import (
    split_dense_blocks,
    should_sample,
    leader_pairs,
    get_unresolved_blocks,
    pairs_within_blocks,
    with_texts,
)
from wardlens.llm.line_passages import (
    line_sketches,
    overlapping_lines,
    build_candidate_blocks,
)
from wardlens.operators.components import with_component
from wardlens.operators.joins import (
    semi_join_keys,
    lookup_join,
    estimate_total_bytes,
    sharing_broadcasts,
)
from wardlens.session import get_target_parallelism
from wardlens.workspace import materialize, materialize_and_clean_shuffle

# One bit narrower than a bigint, so that full-width sums never overflow into the sign bit.
FINGERPRINT_BITS = 63

# Seven counters of this width are packed into one bigint.
_COUNTER_BITS = 9

# Candidates per line in a block after the leader comparison, and the growth factor for each later round.
_PARTNERS = 32

# The search runs dozens of lookup joins, and the driver holds several of their broadcasts at a time.
_BROADCAST_SHARES = 4


def normalised_words(line: Column) -> Column:
    """Split a line into lowercase alphanumeric words. Listing a-z first avoids a Unicode lookup for most characters."""
    return regexp_extract_all(lower(line), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def fingerprint_bands(lines: DataFrame, similarity: float) -> DataFrame:
    """Replace ``words`` with rows of zero-based ``band`` and ``bits``, whose bitwise OR is the line's SimHash.

    A SimHash bit is set if it is set in over half of the distinct word hashes. Numbers are excluded when they make up
    so little of the line that changing them all would leave it similar, so lines that differ only in a date or a
    counter get the same fingerprint. The other columns must form a unique key. Rows without words are dropped.

    Bit counts use plain sums, which support codegen and are aggregated before the shuffle. Nine sums of seven packed
    counters cover all the bits in one band. A line that would overflow a counter uses seven bands, one sum per bit.
    """
    words, char_after_digits = col("words"), ":"
    non_numeric = F.filter(words, lambda word: word >= char_after_digits)
    mostly_words = length(array_join(non_numeric, " ")) >= similarity * length(
        array_join(words, " ")
    )
    features = when(
        (array_min(words) < char_after_digits) & mostly_words, non_numeric
    ).otherwise(words)
    hashes = array_distinct(transform(features, lambda word: xxhash64(word)))

    fits_counter = col("voters") < 2**_COUNTER_BITS
    first_bit = col("band") * _COUNTER_BITS
    last_band = when(fits_counter, 0).otherwise(FINGERPRINT_BITS // _COUNTER_BITS - 1)
    mask = when(
        fits_counter, (2**FINGERPRINT_BITS - 1) // (2**_COUNTER_BITS - 1)
    ).otherwise(1)
    word_hashes = (
        lines.withColumn("hashes", hashes)
        .withColumn("voters", size("hashes"))
        .withColumn("band", explode(sequence(lit(0), last_band)))
        .withColumn("hash", explode_outer("hashes"))
        .withColumns(
            {"hash": _shift_right_unsigned(col("hash"), first_bit), "ones": mask}
        )
    )
    keys = [*(name for name in lines.columns if name != "words"), "band"]
    offsets = range(_COUNTER_BITS)
    sums = [
        F.sum(shiftrightunsigned("hash", i).bitwiseAND(col("ones"))).alias(f"votes_{i}")
        for i in offsets
    ]
    counts = (
        word_hashes.groupBy(*keys, "voters")
        .agg(*sums)
        .filter(col("votes_0").isNotNull())
    )

    # Bias each counter so that its top bit is set exactly when the count is a majority.
    top_bit = when(fits_counter, _COUNTER_BITS).otherwise(FINGERPRINT_BITS) - 1
    bias = (
        _shift_left(lit(1).cast("long"), top_bit) - 1 - shiftright("voters", 1)
    ) * mask
    majority_bits = [
        _shift_right_unsigned(bias + col(f"votes_{i}"), top_bit).bitwiseAND(mask)
        for i in offsets
    ]
    return counts.select(
        *keys,
        _shift_left(sum(map(shiftleft, majority_bits, offsets)), first_bit).alias(
            "bits"
        ),
    )


@sharing_broadcasts(_BROADCAST_SHARES)
def linked_lines(
    distinct: DataFrame,
    every_sketch: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    similarity: float,
    max_distance: int,
) -> DataFrame:
    """Return the lines that have a candidate match, each with its connected ``component``.

    Two lines are candidates if their fingerprints are within ``max_distance`` or they share enough passages.

    ``distinct`` is a materialized table with one row per ``line``, its ``fingerprint`` and its number of ``copies``.
    ``every_sketch`` holds the ``line_sketches`` of all those lines and is read once. ``with_text`` adds ``text``
    to a subset of ``distinct``, so that only the lines to be verified are shuffled.

    A near-duplicate cluster has far more edges than it needs to be connected. Each line is therefore compared with one
    candidate per bucket first, then with growing samples of those still in other components, until none remain.
    """
    fingerprints = materialize_and_clean_shuffle(
        distinct.groupBy("fingerprint").agg(count("*").alias("lines"))
    )
    entries = pigeonhole_buckets(fingerprints, FINGERPRINT_BITS, max_distance).select(
        "bucket", "fingerprint"
    )
    is_close = _within_hamming_distance(
        col("one.fingerprint"), col("other.fingerprint"), max_distance
    )
    same_bucket = col("one.bucket") == col("other.bucket")
    is_different = col("one.fingerprint") != col("other.fingerprint")
    matches = entries.alias("one").join(
        entries.alias("other"), same_bucket & is_close & is_different, "left_semi"
    )
    shared = fingerprints.filter(col("lines") > 1).select(
        col("fingerprint").alias("bucket"), "fingerprint"
    )
    matches = materialize_and_clean_shuffle(matches.unionByName(shared))

    overlaps = materialize_and_clean_shuffle(
        overlapping_lines(every_sketch, distinct.count(), similarity)
    )
    candidates = semi_join_keys(distinct, matches.select("fingerprint")).unionByName(
        semi_join_keys(distinct, overlaps)
    )
    lines = materialize_and_clean_shuffle(with_text(candidates.distinct()))
    texts, tried = lines.select("line", "text"), []

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = materialize_and_clean_shuffle(_dealt_out(pairs, tried))
        tried.append(pairs.select("a", "b"))
        return with_texts(pairs, texts, "a", "b").filter(
            is_edit_similar(col("text_a"), col("text_b"), similarity)
        )

    def merge_components(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = materialize_and_clean_shuffle(
            verify_pairs(pairs).select("component_a", "component_b").toDF("a", "b")
        )
        return materialize(
            with_component(groups.withColumnRenamed("component", "node"), edges).drop(
                "node"
            )
        )

    sketches = materialize(
        line_sketches(lines.select("line", "copies", "text"), similarity)
    )
    blocks = materialize_and_clean_shuffle(
        build_candidate_blocks(sketches, lines.count())
    )
    pairs = _initial_candidate_pairs(lines, matches, max_distance).unionByName(
        leader_pairs(blocks, similarity)
    )
    pairs = pairs.withColumns({"component_a": col("a"), "component_b": col("b")})
    groups = merge_components(
        lines.drop("text", "copies").withColumn("component", col("line")), pairs
    )

    blocks = split_dense_blocks(
        get_unresolved_blocks(blocks, groups), groups, texts, similarity
    )
    sample_size = _PARTNERS
    while not (large_blocks := blocks.filter(should_sample(sample_size))).isEmpty():
        groups = merge_components(
            groups, pairs_within_blocks(blocks, sample_size, similarity)
        )
        blocks = get_unresolved_blocks(large_blocks, groups)
        sample_size = sample_size * _PARTNERS
    pairs = pairs_within_blocks(blocks, sample_size, similarity)
    return merge_components(
        groups, pairs.unionByName(_pairs_between_groups(groups, matches, max_distance))
    )


def _initial_candidate_pairs(
    lines: DataFrame, matches: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each fingerprint's leader with its other lines and the smallest close fingerprint's leader per bucket."""
    leaders = lines.groupBy("fingerprint").agg(F.min("line"))
    leader_bytes = estimate_total_bytes(lines.select("fingerprint", "line"))

    def pair_with_min_neighbour(member: Column) -> Column:
        neighbours = F.filter(
            "members",
            lambda x: _within_hamming_distance(member, x, max_distance) & (x != member),
        )
        min_neighbour = array_min(neighbours)
        return struct(
            least(member, min_neighbour).alias("low"),
            greatest(member, min_neighbour).alias("high"),
        )

    buckets = matches.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    near_pairs = buckets.select(inline(transform("members", pair_with_min_neighbour)))
    near_pairs = lookup_join(
        near_pairs, leaders.toDF("low", "a"), ["low"], lookup_bytes=leader_bytes
    ).select("a", "high")
    exact_pairs = lines.select(col("line").alias("a"), col("fingerprint").alias("high"))
    pairs = lookup_join(
        near_pairs.unionByName(exact_pairs),
        leaders.toDF("high", "b"),
        ["high"],
        lookup_bytes=leader_bytes,
    )
    return pairs.select("a", "b").filter(col("a") != col("b"))


def _pairs_between_groups(
    groups: DataFrame, matches: DataFrame, max_distance: int
) -> DataFrame:
    """Return pairs of lines in different components whose fingerprints are within ``max_distance``."""
    entries = materialize(
        lookup_join(
            groups.select("fingerprint", "component").distinct(),
            matches,
            ["fingerprint"],
        )
    )
    entries = entries.select("bucket", "fingerprint", "component")
    left, right = (
        entries.toDF("bucket", f"fingerprint_{side}", f"component_{side}")
        for side in ("a", "b")
    )
    is_close = _within_hamming_distance(
        col("fingerprint_a"), col("fingerprint_b"), max_distance
    )
    pairs = (
        left.join(right, "bucket")
        .filter((col("component_a") < col("component_b")) & is_close)
        .drop("bucket")
    )
    members = groups.select("line", "fingerprint", "component")
    member_bytes = estimate_total_bytes(members)
    for side in ("a", "b"):
        join_keys = [f"fingerprint_{side}", f"component_{side}"]
        pairs = lookup_join(
            pairs, members.toDF(side, *join_keys), join_keys, lookup_bytes=member_bytes
        )
    return pairs.select("a", "b", "component_a", "component_b")


def _dealt_out(pairs: DataFrame, tried: list[DataFrame]) -> DataFrame:
    """Return distinct pairs not in ``tried``, repartitioned across all cores: cheap to shuffle but costly to verify."""
    for low, high in (("a", "b"), ("component_a", "component_b")):
        pairs = pairs.withColumns({low: least(low, high), high: greatest(low, high)})
    pairs = pairs.repartition(
        get_target_parallelism(pairs.sparkSession), "a", "b"
    ).distinct()
    return (
        pairs.join(
            reduce(DataFrame.union, tried).hint("merge"), ["a", "b"], "left_anti"
        )
        if tried
        else pairs
    )


def _within_hamming_distance(left: Column, right: Column, max_distance: int) -> Column:
    return bit_count(left.bitwiseXOR(right)) <= max_distance


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)


def _shift_right_unsigned(value: Column, num_bits: Column) -> Column:
    return call_function("shiftrightunsigned", value, num_bits)
