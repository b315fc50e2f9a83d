"""Detect benchmark contamination in a corpus, including items whose parts have been reordered."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wardlens.llm.rows import DOCUMENT_KEY, document_key, unwrap_rows, wrap_rows
from wardlens.llm.sparse_join import sparse_join
from wardlens.llm.tasks import map_rows
from wardlens.llm.tiling import greedy_tiles, rolling_hashes, word_hashes
from wardlens.operators.joins import lookup_join, estimate_total_bytes
from wardlens.workspace import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The Bloom filter of benchmark seeds is capped at 32 MB. Saturation adds false positives, never false negatives.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 28
_FILTER_SHIFTS = (0, 18, 36)

_PORTION_BYTES = 4 * 1024 * 1024

_MATCH_COLUMNS = (
    "doc_id long, doc long, digest long, item_id long, coverage double,"
    " tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each matching (document, benchmark item) pair.

    A tile is a shared run of at least ``min_match`` words, and tiles do not overlap. ``coverage`` is the fraction of
    the item's words in tiles, regardless of their order in the document, and must be at least ``min_coverage``.
    Tile positions are zero-based word offsets. Case and punctuation are ignored.

    Null or empty texts, texts of fewer than ``min_match`` words, and empty tables produce no matches. Long texts are
    not truncated. Rows are deduplicated by id and text, null ids are preserved, and columns other than the ids and
    ``text`` are ignored.
    """
    return _find_matches(docs, benchmark, min_match, min_coverage).drop(*DOCUMENT_KEY)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``contaminated`` flag to each row, with the ``item_id`` and ``coverage`` of its highest-coverage match.

    Ties are broken by smallest item id. ``item_id`` and ``coverage`` are null for uncontaminated rows. Existing columns
    with these three names are overwritten.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("order"), "item_id", "coverage")
    ).alias("best")
    matches_df = materialize(
        _find_matches(docs, benchmark, min_match, min_coverage)
        .groupBy(*DOCUMENT_KEY)
        .agg(best_match)
    )
    flagged_df = sparse_join(
        wrap_rows(docs, *document_key()), matches_df, DOCUMENT_KEY, "left"
    )
    flagged_df = flagged_df.select(
        "row",
        col("best").isNotNull().alias("contaminated"),
        "best.item_id",
        "best.coverage",
    )
    return unwrap_rows(flagged_df, ["contaminated", "item_id", "coverage"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_contamination``, leaving the rest unchanged."""
    matches_df = materialize(
        _find_matches(docs, benchmark, min_match, min_coverage)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return unwrap_rows(
        sparse_join(
            wrap_rows(docs, *document_key()), matches_df, DOCUMENT_KEY, "left_anti"
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Join on seeds (hashed n-grams of ``min_match`` words), then tile the pairs that could reach ``min_coverage``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items_df = materialize(_prepare_benchmark_items(benchmark, min_match, min_coverage))
    excerpts_df = materialize(
        _extract_excerpts(docs, _build_seed_bloom_filter(items_df), min_match)
    )

    doc_seeds_df = excerpts_df.select(*DOCUMENT_KEY, explode("seeds").alias("seed"))
    seed_matches_df = lookup_join(
        doc_seeds_df, materialize(_select_join_seeds(items_df, min_match)), ["seed"]
    )
    match_counts_df = seed_matches_df.groupBy(*DOCUMENT_KEY, "item", "lacking").agg(
        count("*").alias("seeds")
    )
    candidates_df = materialize(
        match_counts_df.filter(col("seeds") * min_match >= col("lacking")).select(
            *DOCUMENT_KEY, "item"
        )
    )

    # A document may contain an entire benchmark, so join it to size-bounded batches of items rather than to each item.
    patterns_df = items_df.drop("seeds", "size")
    pattern_bytes = estimate_total_bytes(patterns_df)
    batch_id = pmod("item", pattern_bytes // _PORTION_BYTES + 1)
    grouped_pairs = lookup_join(
        candidates_df, patterns_df, ["item"], lookup_bytes=pattern_bytes
    ).groupBy(*DOCUMENT_KEY, batch_id)
    batches_df = grouped_pairs.agg(
        collect_list(struct("item_id", "needed", "words")).alias("items")
    )
    tiling_input_df = batches_df.join(excerpts_df, DOCUMENT_KEY).select(
        "doc_id", *DOCUMENT_KEY, "excerpt", "positions", "items"
    )
    return map_rows(
        tiling_input_df, lambda rows: _tile_candidates(rows, min_match), _MATCH_COLUMNS
    )


def _tile_candidates(rows: Iterator[tuple], min_match: int) -> Iterator[tuple]:
    """Run greedy string tiling for each item against only the excerpt spans that contain its seeds."""
    for *doc_keys, excerpt, positions, items in rows:
        words, doc_positions = np.frombuffer(excerpt, np.uint64), np.frombuffer(
            positions, np.int32
        )
        seeds = rolling_hashes(words, min_match)
        seed_order = np.argsort(seeds)
        for item in items:
            pattern = np.frombuffer(item["words"], np.uint64)
            item_seeds = np.unique(rolling_hashes(pattern, min_match))
            ranges = zip(
                *(
                    np.searchsorted(seeds, item_seeds, side, seed_order)
                    for side in ("left", "right")
                )
            )
            span_words, span_positions = _extract_spans(
                words,
                np.concatenate([seed_order[start:end] for start, end in ranges]),
                min_match,
            )
            tiles = sorted(greedy_tiles(pattern, span_words, min_match))
            if (covered_count := sum(tile.length for tile in tiles)) >= item["needed"]:
                doc_tiles = [
                    (item_start, int(doc_positions[span_positions[span_start]]), length)
                    for item_start, span_start, length in tiles
                ]
                yield *doc_keys, item["item_id"], covered_count / len(
                    pattern
                ), doc_tiles


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Compute each distinct item's hashed ``words``, ordered ``seeds`` and minimum tiled word count (``needed``)."""

    def hash_items(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_key, item_id, text in rows:
            if len(words := word_hashes(text)) >= min_match:
                yield item_key, item_id, len(words), words.tobytes(), rolling_hashes(
                    words, min_match
                ).view(np.int64)

    distinct_df = benchmark.select(col("item_id").cast("long"), "text").distinct()
    keyed_df = distinct_df.select(
        xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    items_df = map_rows(
        keyed_df,
        hash_items,
        "item long, item_id long, size int, words binary, seeds array<long>",
    )
    return items_df.withColumn(
        "needed", greatest(ceil(col("size") * min_coverage - 1e-9), lit(1)).cast("int")
    )


def _select_join_seeds(items_df: DataFrame, min_match: int) -> DataFrame:
    """Select the join seeds, one row per position in an ``item``, with the word count they must cover (``lacking``).

    A phrase common to many items would pair each of them with every document containing it. To limit this fan-out, an
    item's most frequent seeds are dropped, as long as they cannot reach the coverage threshold on their own, and their
    words are assumed to be covered.
    """
    seeds_df = items_df.select(
        "item", "size", "needed", posexplode("seeds").alias("position", "seed")
    )
    seed_counts_df = lookup_join(
        seeds_df, seeds_df.groupBy("seed").agg(count("*").alias("uses")), ["seed"]
    )
    sorted_seeds = sort_array(collect_list(struct("position", "seed", "uses"))).alias(
        "seeds"
    )
    item_seeds_df = seed_counts_df.groupBy("item", "size", "needed").agg(sorted_seeds)

    def max_seed_frequency(position):
        covering_seeds = F.slice(
            "seeds",
            greatest(position - min_match + 1, lit(1)),
            least(position, lit(min_match)),
        )
        return array_max(covering_seeds["uses"])

    cutoffs_df = item_seeds_df.withColumn(
        "uses", transform(sequence(lit(1), "size"), max_seed_frequency)
    )
    cutoffs_df = cutoffs_df.withColumn(
        "limit", element_at(sort_array("uses", asc=False), col("needed"))
    )
    remaining_count = col("needed") - size(
        F.filter("uses", lambda frequency: frequency > col("limit"))
    )
    selective_seeds = F.filter("seeds", lambda seed: seed["uses"] <= col("limit"))[
        "seed"
    ]
    return cutoffs_df.select(
        "item", remaining_count.alias("lacking"), selective_seeds.alias("telling")
    ).select("item", "lacking", explode("telling").alias("seed"))


def _build_seed_bloom_filter(items_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all seeds, packed into an array of 64-bit blocks."""
    seeds_df = items_df.select(explode("seeds").alias("seed"))
    num_bits = min(
        1 << (max(seeds_df.count(), 1) * _FILTER_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_idx = [
        shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1).cast("int")
        for shift in _FILTER_SHIFTS
    ]
    set_bits_df = seeds_df.select(explode(array(*bit_idx)).alias("bit"))
    nonzero_blocks = (
        set_bits_df.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitset.view(np.uint64)


def _extract_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Reduce each document to the words in seeds that pass the Bloom filter. No other word can be part of a tile."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def build_excerpts(rows: Iterator[tuple]) -> Iterator[tuple]:
        bitset = broadcast_filter.value
        for *doc_keys, text in rows:
            words = word_hashes(text)
            seeds = rolling_hashes(words, min_match)
            starts = np.arange(len(seeds))
            for shift in _FILTER_SHIFTS:
                bit_idx = (seeds[starts] >> shift) & (64 * len(bitset) - 1)
                starts = starts[(bitset[bit_idx >> 6] >> (bit_idx & 63)) & 1 == 1]
            if len(starts):
                excerpt, positions = _extract_spans(words, starts, min_match)
                yield *doc_keys, excerpt.tobytes(), positions.tobytes(), np.unique(
                    seeds[starts]
                ).view(np.int64)

    keyed_df = docs.select(col("doc_id").cast("long"), *document_key(), "text")
    schema = "doc_id long, doc long, digest long, excerpt binary, positions binary, seeds array<long>"
    return map_rows(keyed_df, build_excerpts, schema).dropDuplicates(DOCUMENT_KEY)


def _extract_spans(
    words: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words and positions covered by spans of ``length`` words beginning at ``starts``.

    Each contiguous run ends with a zero sentinel that never matches, so tiles cannot cross from one run to the next.
    """
    covered_positions = np.unique(starts[:, None] + np.arange(length))
    positions = np.union1d(covered_positions, covered_positions + 1).astype(np.int32)
    span_words = np.zeros(len(positions), np.uint64)
    span_words[np.searchsorted(positions, covered_positions)] = words[covered_positions]
    return span_words, positions
