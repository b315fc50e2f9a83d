"""Test decontamination against a brute-force implementation of greedy string tiling."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tests.tables import read_rows
from wardlens.literals import create_arrow_df
from wardlens.llm import decontamination, queries
from wardlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from wardlens.llm.tiling import greedy_tiles


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(left, right):
        length = 0
        while (
            pattern[left + length : left + length + 1]
            == text[right + length : right + length + 1]
            != []
        ):
            length += 1
        return length

    while True:
        matches = [
            (-match_length(*pair), *pair)
            for pair in product(range(len(pattern)), range(len(text)))
        ]
        neg_length, left, right = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((left, right, -neg_length))
        pattern[left : left - neg_length], text[right : right - neg_length] = [
            "<"
        ] * -neg_length, [">"] * -neg_length


def benchmark(spark, rows):
    return create_arrow_df(spark, list(rows), "item_id long, text string")


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(pattern, text, min_match):
    actual = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_tiles(pattern, text, min_match)


def test_query_flags_only_documents_containing_benchmark_items(spark, corpus_dir):
    def normalise(text):
        return " " + " ".join(re.findall(r"\w+", text.lower())) + " "

    items = [
        (row["item_id"], normalise(row["text"]))
        for row in read_rows(corpus_dir, "benchmark")
    ]
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        text = normalise(row["text"])
        matches = [item_id for item_id, item in items if item in text]
        expected.append(
            (row["doc_id"], True, min(matches), 1.0)
            if matches
            else (row["doc_id"], False, None, None)
        )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.contaminated_documents(spark, corpus_dir), expected)


@pytest.mark.usefixtures("large_scale_joins")
@pytest.mark.parametrize("filter_bits", [64, 1 << 28])
def test_shared_phrases_and_fragments_match_brute_force(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    template = words(rng, 9)
    items = [template * (i % 2) + words(rng, rng.randint(4, 22)) for i in range(12)] + [
        ["la"] * 12
    ]

    def generate_fragmented_doc():
        item = rng.choice(items)
        starts = rng.choices(range(len(item)), k=4)
        parts = [
            item[start : start + rng.randint(3, 9)] + words(rng, rng.randint(0, 2))
            for start in starts
        ]
        return [
            word for part in [*parts, template * rng.randint(0, 1)] for word in part
        ]

    docs = [generate_fragmented_doc() for _ in range(60)]
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = sorted(reference_tiles(item, doc, 4))
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    assert any(len(tiles) > 1 for *_, tiles in expected)
    doc_rows, item_rows = (enumerate(map(" ".join, texts)) for texts in (docs, items))
    result = find_contamination(documents(spark, doc_rows), benchmark(spark, item_rows))
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.tiles))) for row in result.collect()], expected
    )


def test_handles_reordered_passages_and_edge_cases(spark):
    # The question is synthetic test data.
    question = "A red kite circles the old mill. Seven geese cross the frozen pond. Which bird lands there first?"
    reordered = "which BIRD lands there first; so seven geese cross the frozen pond,\na red kite circles the old mill"
    edge_case_items = [(1, None), (2, ""), (3, "Two words"), (None, "w x y z")]
    items = benchmark(
        spark, [(8, question), (7, question), (7, question), *edge_case_items]
    )
    contaminated = [
        (100, reordered),
        (100, reordered),
        (None, "filler " * 300_000 + question),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "A red kite circles the old mill, and nothing more."),
        (None, "harmless"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*contaminated, (101, "v w x y z"), *clean])
    )
    flagged = flag_contamination(docs, with_conflicting_columns(items))
    expected = [(row[0], True, 7, 1.0) for row in contaminated] + [
        (row[0], False, None, None) for row in clean
    ]
    expected.append((101, True, None, 1.0))
    assert_same_rows(
        flagged.select("doc_id", "contaminated", "item_id", "coverage"), expected
    )
    assert_conflicting_columns_preserved(flagged)
    assert_same_rows(drop_contaminated(docs, items).select("doc_id", "text"), clean)


def test_document_containing_entire_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_PORTION_BYTES", 500_000)
    rng = random.Random(2)
    items = [" ".join(words(rng, 30)) for _ in range(3000)]
    result = find_contamination(
        documents(spark, [(1, "\n".join(items))]), benchmark(spark, enumerate(items))
    )
    expected = [(item_id, 0, 30 * item_id, 30) for item_id in range(3000)]
    assert_same_rows(result.selectExpr("item_id", "inline(tiles)"), expected)


def test_empty_tables(spark):
    rows = [(1, "one two three four")]
    assert_same_rows(
        drop_contaminated(documents(spark, rows), benchmark(spark, [])), rows
    )
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
