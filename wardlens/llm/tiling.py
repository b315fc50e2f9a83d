"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of word hashes."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

_WORD_PATTERN = re.compile(r"\w+")
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A match of ``length`` consecutive words, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def word_hashes(text: str | None) -> np.ndarray:
    """Return a 64-bit hash of each word after NFKC normalisation and lowercasing, ignoring punctuation."""
    words = _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text or "").lower())
    return np.fromiter(
        map(xxh64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def rolling_hashes(words: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``window_size`` words using prefix sums."""
    if len(words) < window_size:
        return words[:0]
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_HASH_BASE, len(words)), out=prefix_sums[1:])
    return (prefix_sums[window_size:] - prefix_sums[:-window_size]) * _powers(
        _INVERSE_HASH_BASE, len(words) - window_size + 1
    )


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find non-overlapping tiles by repeatedly marking the longest unmarked match of at least ``min_match`` words.

    Ties are broken by the earliest offset in the pattern, then in the text. The search length is halved on each
    pass, so long matches are marked before their many shorter submatches can be enumerated.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = 2 * max(min(len(pattern), len(text)), min_match)
    while search_length > min_match and pattern_unmarked.sum() >= min_match:
        search_length = max(search_length // 2, min_match)
        heap = list(
            _maximal_matches(
                pattern, pattern_unmarked, text, text_unmarked, search_length
            )
        )
        heapify(heap)
        while heap and pattern_unmarked.sum() >= search_length:
            neg_length, pattern_pos, text_pos = heappop(heap)
            pattern_mask = pattern_unmarked[pattern_pos : pattern_pos - neg_length]
            text_mask = text_unmarked[text_pos : text_pos - neg_length]
            if (unmarked := pattern_mask & text_mask).all():
                pattern_mask[:] = text_mask[:] = False
                tiles.append(Tile(pattern_pos, text_pos, -neg_length))
            else:
                for offset, length in _find_runs(unmarked, search_length):
                    heappush(heap, (-length, pattern_pos + offset, text_pos + offset))
    return tiles


def _maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for each unmarked match of at least ``search_length`` words.

    Rolling hash matches only identify candidate diagonals, which are then compared word by word.
    """
    positions_by_hash = defaultdict(list)
    for i, window_hash in _unmarked_windows(pattern, pattern_unmarked, search_length):
        positions_by_hash[window_hash].append(i)
    shifts = {
        j - i
        for j, window_hash in _unmarked_windows(text, text_unmarked, search_length)
        for i in positions_by_hash.get(window_hash, ())
    }
    for shift in shifts:
        start = max(0, -shift)
        stop = min(len(pattern), len(text) - shift)
        pattern_span = slice(start, stop)
        text_span = slice(start + shift, stop + shift)
        for offset, length in _find_runs(
            (pattern[pattern_span] == text[text_span])
            & pattern_unmarked[pattern_span]
            & text_unmarked[text_span],
            search_length,
        ):
            yield -length, start + offset, start + shift + offset


def _unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, window_size: int
) -> Iterator[tuple[int, int]]:
    for start, run_length in _find_runs(unmarked, window_size):
        yield from enumerate(
            rolling_hashes(words[start : start + run_length], window_size).tolist(),
            start,
        )


def _find_runs(mask: np.ndarray, min_length: int) -> list[tuple[int, int]]:
    """Return ``(start, length)`` for each run of at least ``min_length`` true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        (start, stop - start)
        for start, stop in zip(edges[::2], edges[1::2])
        if stop - start >= min_length
    ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
