"""Bucket lines by shared shingles, regardless of the Hamming distance between their fingerprints.

Changing a fifth of a line flips a dozen or more SimHash bits, too many for bit blocks to stay selective. Most shingles
are unaffected by such a change, including most of those with the lowest hashes. Lines share a bucket for each pair or
triple of these bottom-k hashes they have in common. Very short lines have too few shingles and are searched exhaustively.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    nvl2,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wardlens.session import get_target_parallelism

# A pair is matched at the scale (length tier) of its longer line. Every scale but the last has a maximum length.
_TINY, _SHORT, _MEDIUM, _LONG = range(4)
_TINY_CHARS = 14
_SHORT_CHARS = 31
_MEDIUM_CHARS = 79

# Longer lines use longer shingles, so that unrelated lines share few. In long lines, shingles start at word boundaries.
_SHINGLE_PATTERNS = {
    _SHORT: "(?=(.{4}))",
    _MEDIUM: "(?=(.{6}))",
    _LONG: " (?=(.{1,10}))",
}

# Lines with an average word length above this, as in scripts without spaces, are also shingled at the medium scale.
_WORD_CHARS = 12

# How many of a line's lowest hashes are used as bucket anchors, in bucket keys, and to estimate overlap, respectively.
_ANCHORS, _BUCKETED, _SAMPLED = 5, 8, 20

# About half the expected overlap of two lines that differ in a fifth of their words.
_MIN_OVERLAP = 0.3

# All lines in a bucket larger than this are assumed to have a candidate. Affects performance only; no pair is missed.
SEARCHED_ROWS = 256

_LINES_PER_TASK = 20_000


def line_sketches(lines: DataFrame, similarity: float) -> DataFrame:
    """Replace each line's ``text`` with its bottom-k shingle hashes, at every scale that a similar line may have."""
    text, length, scale, hashes = (
        col(name) for name in ("text", "length", "scale", "hashes")
    )
    max_match_length = floor(length / similarity + 1e-9)
    has_long_words = length > _WORD_CHARS * (
        octet_length(text) - octet_length(replace(text, lit(" "))) + 1
    )
    scale_conditions = {
        _TINY: length.between(1, _TINY_CHARS),
        _SHORT: (max_match_length > _TINY_CHARS) & (length <= _SHORT_CHARS),
        _MEDIUM: (max_match_length > _SHORT_CHARS)
        & ((length <= _MEDIUM_CHARS) | has_long_words),
        # One changed word affects much of a medium line, so also sketch it at the long scale to improve recall.
        _LONG: max_match_length > _SHORT_CHARS,
    }
    scales = array_compact(
        array(
            *[
                when(condition, scale_id)
                for scale_id, condition in scale_conditions.items()
            ]
        )
    )
    shingles = when(scale == _TINY, _deletion_variants(text, similarity))
    for scale_id in _SHINGLE_PATTERNS:
        shingles = shingles.when(scale == scale_id, _extract_shingles(text, scale_id))

    anchors = when(scale == _TINY, hashes).otherwise(F.slice(hashes, 1, _ANCHORS))
    sampled_hashes = F.slice(hashes, 1, when(scale == _TINY, 0).otherwise(_SAMPLED))
    sample = transform(
        sampled_hashes, lambda value: value.bitwiseAND(0x7FFF).cast("short")
    )
    passthrough_cols = lines.drop("text").columns
    return (
        lines.withColumn("length", F.length(text))
        .withColumn("scale", explode(scales))
        .withColumn("hashes", _sorted_hashes(shingles))
        .select(
            *passthrough_cols,
            "length",
            "scale",
            anchors.alias("anchors"),
            sample.alias("sample"),
        )
    )


def word_shingles(text: Column) -> Column:
    """Return the character shingle that starts at each word."""
    return _extract_shingles(text, _LONG)


def bottom_k_hashes(shingles: Column) -> Column:
    """Return the lowest distinct shingle hashes, up to the sketch sample size."""
    return F.slice(_sorted_hashes(shingles), 1, _SAMPLED)


def overlapping_lines(
    sketches: DataFrame, line_count: int, similarity: float
) -> DataFrame:
    """Return each ``line`` that has a candidate or is in a bucket too large to search, without enumerating pairs."""

    def has_candidate(member: Column) -> Column:
        return exists(
            "members", lambda other: is_candidate_pair(member, other, similarity)
        )

    unsearched_line = when(col("rows") > SEARCHED_ROWS, col("line")).alias("unsearched")
    buckets = _bucket_rows(sketches, line_count).groupBy(
        "bucket", "anchor", unsearched_line
    )
    buckets = buckets.agg(
        collect_list(struct("line", "length", "sample")).alias("members")
    )
    candidate_lines = nvl2(
        "unsearched", array("unsearched"), F.filter("members", has_candidate)["line"]
    )
    return buckets.select(explode(candidate_lines).alias("line")).distinct()


def build_candidate_blocks(sketches: DataFrame, line_count: int) -> DataFrame:
    """Return rows of block id (``circle``), ``leader`` and member sketch. Lines that share a bucket share a block.

    A bucket's leader is its line with the most ``copies``, the likeliest original. Buckets with the same leader mostly
    overlap, so they are merged into one block. ``by_words`` flags blocks whose lines were bucketed by ``word_shingles``.

    ``sketches`` must be materialized. Bucketing needs only a sample prefix, so the full sample is joined at the end.
    """
    scale = col("scale")
    leader = F.max(struct("copies", "line")).over(
        Window.partitionBy("bucket", "anchor")
    )["line"]
    tiny_bucket = when(scale == _TINY, col("bucket")).alias("tiny_bucket")
    block_id = coalesce("tiny_bucket", xxhash64("leader", scale)).alias("circle")
    bucketed = _bucket_rows(
        sketches.withColumn("sample", F.slice("sample", 1, _BUCKETED)), line_count
    )
    assignments = (
        bucketed.select("line", "scale", leader.alias("leader"), tiny_bucket)
        .repartition("line", "scale")
        .distinct()
    )
    members = assignments.join(
        sketches.select("line", "scale", "length", "sample").hint("merge"),
        ["line", "scale"],
    )
    return members.select(
        block_id,
        "leader",
        (scale == _LONG).alias("by_words"),
        "line",
        "length",
        "sample",
    )


def is_candidate_pair(left: Column, right: Column, similarity: float) -> Column:
    """Check whether two sketches are close enough in length, and share enough shingles, to be worth verifying."""
    lengths, samples = (
        [member[name] for member in (left, right)] for name in ("length", "sample")
    )
    has_similar_length = least(*lengths) + 1e-9 >= similarity * greatest(*lengths)
    has_min_overlap = size(array_intersect(*samples)) >= _MIN_OVERLAP * least(
        *map(size, samples)
    )
    return has_similar_length & (left["line"] != right["line"]) & has_min_overlap


def _extract_shingles(text: Column, scale: int) -> Column:
    return regexp_extract_all(
        concat(lit(" "), text, lit(" ")), lit(_SHINGLE_PATTERNS[scale]), 1
    )


def _sorted_hashes(shingles: Column) -> Column:
    return sort_array(
        array_distinct(transform(shingles, lambda shingle: F.hash(shingle)))
    )


def _deletion_variants(text: Column, similarity: float) -> Column:
    """Return all variants of a tiny text with up to ``1 - similarity`` of it deleted. Similar texts share a variant."""

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(0), F.length(variant))
        return transform(
            positions,
            lambda index: concat(F.left(variant, index), substr(variant, index + 2)),
        )

    variants = array(text)
    for _ in range(int(_TINY_CHARS * (1 - similarity) + 1e-9)):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return F.filter(
        variants,
        lambda variant: F.length(variant) + 1e-9 >= similarity * F.length(text),
    )


def _bucket_rows(sketches: DataFrame, line_count: int) -> DataFrame:
    """Return the sketches in each ``bucket`` with multiple ``rows``, shuffling them once per anchor, not per bucket."""
    scale = col("scale")
    rank = col("rank")
    later_hashes = col("later")
    num_partitions = max(
        get_target_parallelism(sketches.sparkSession), line_count // _LINES_PER_TASK
    )
    anchored = sketches.select(
        "*", posexplode_outer("anchors").alias("rank", "anchor")
    ).drop("anchors")

    def pack_hash_pairs(second: Column, index: Column) -> Column:
        return transform(
            F.slice(later_hashes, index + 2, _BUCKETED),
            lambda third: second * 0x8000 + third,
        )

    # Padding ensures that deletion variants and lines with very few distinct shingles still get a bucket.
    padded = concat("sample", lit([0, 0]).cast("array<short>"))
    hashes_after_anchor = when(scale == _TINY, padded).otherwise(
        F.slice(padded, rank + 2, _BUCKETED - rank - 1)
    )
    key_suffixes = when(scale == _LONG, later_hashes).otherwise(
        flatten(transform(later_hashes, pack_hash_pairs))
    )
    return (
        anchored.repartition(num_partitions, "anchor")
        .withColumn("later", hashes_after_anchor)
        .withColumn("companions", array_distinct(key_suffixes))
        .withColumn("companion", explode_outer("companions"))
        .select(
            xxhash64("scale", "anchor", "companion").alias("bucket"),
            *anchored.drop("rank").columns,
        )
        .withColumn("rows", count("*").over(Window.partitionBy("bucket", "anchor")))
        .filter(col("rows") > 1)
    )
