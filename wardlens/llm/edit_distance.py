"""An exact edit-similarity check that stays fast on long texts.

Edit distance takes quadratic time. Splitting both texts into aligned chunks and summing the chunk distances gives
an upper bound in linear time. These bounds accept nearly all similar pairs, and only the rest need a full comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    exists,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    transform,
    when,
    zip_with,
)

_WORD = " ?[^ ]{0,256}"

# Up to this length, computing the full distance is faster than computing a bound.
_MAX_UNSPLIT_CHARS = 100

# Larger chunks cost more but tolerate a larger offset between the two texts.
_CHUNK_CHARS = (256, 4096)

# The full comparison exits early on dissimilar texts, so chunking only pays off above this length.
_CHUNKING_THRESHOLD = 1500


def is_edit_similar(text_a: Column, text_b: Column, similarity: float) -> Column:
    """Return whether the edit distance is at most ``1 - similarity`` times the longer text's length."""
    max_edits = floor(_max_length(text_a, text_b) * (1 - similarity) + 1e-9).cast("int")

    def is_within_max_edits(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        is_similar = when(_max_length(left, right) <= max_edits, True)
        for chunk_size in _CHUNK_CHARS:
            should_chunk = _max_length(left, right) > max(
                2 * chunk_size, _CHUNKING_THRESHOLD
            )
            is_similar = is_similar.when(
                should_chunk
                & (
                    _distance_upper_bound(left, right, f"(?s).{{1,{chunk_size}}}")
                    <= max_edits
                ),
                True,
            )
        return is_similar.otherwise(
            call_function("levenshtein", left, right, max_edits) >= 0
        )

    # Wrap in single-element arrays so that each step is evaluated once, however often the next step references it.
    without_prefix = transform(
        array(array(text_a, text_b)),
        lambda pair: _strip_common_affix(pair, F.left, F.right),
    )
    without_affixes = transform(
        without_prefix, lambda pair: _strip_common_affix(pair, F.right, F.left)
    )
    return (
        when(F.abs(length(text_a) - length(text_b)) > max_edits, False)
        .when(
            _max_length(text_a, text_b) <= _MAX_UNSPLIT_CHARS,
            call_function("levenshtein", text_a, text_b, max_edits) >= 0,
        )
        .when(_distance_upper_bound(text_a, text_b, _WORD) <= max_edits, True)
        .otherwise(exists(without_affixes, is_within_max_edits))
    )


def _distance_upper_bound(text_a: Column, text_b: Column, chunk_pattern: str) -> Column:
    def chunk_distance(left: Column, right: Column) -> Column:
        return when(left == right, 0).otherwise(
            levenshtein(nvl(left, lit("")), nvl(right, lit("")))
        )

    chunks = [
        regexp_extract_all(text, lit(chunk_pattern), 0) for text in (text_a, text_b)
    ]
    return aggregate(
        zip_with(*chunks, chunk_distance), lit(0), lambda acc, distance: acc + distance
    )


def _strip_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip the common prefix or suffix of two texts, found by binary search. Their edit distance is unchanged."""

    def extend_affix(affix_len: Column, exponent: Column) -> Column:
        candidate_len = affix_len + call_function("shiftleft", lit(1), exponent)
        return when(
            take_affix(pair[0], candidate_len) == take_affix(pair[1], candidate_len),
            candidate_len,
        ).otherwise(affix_len)

    def strip_affix(affix_len: Column) -> Column:
        return transform(
            pair, lambda text: take_remainder(text, length(text) - affix_len)
        )

    exponents = sequence(log2(_max_length(pair[0], pair[1]) + 1).cast("int"), lit(0))
    return aggregate(exponents, lit(0), extend_affix, strip_affix)


def _max_length(text_a: Column, text_b: Column) -> Column:
    return greatest(length(text_a), length(text_b))
