"""Tests that token counts match the SentencePiece library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.tables import read_rows
from wardlens.llm import queries
from wardlens.llm.tasks import WordCache
from wardlens.llm.token_counts import MergeCounter, count_tokens


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return MergeCounter.from_model(model_file)


def test_query_matches_sentencepiece(spark, corpus_dir, library):
    rows = read_rows(corpus_dir, "documents")
    reference_counts = [
        (row["doc_id"], row["text"], len(library.encode(row["text"]))) for row in rows
    ]
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, text, n_tokens in reference_counts
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@settings(max_examples=1500, deadline=None)
@given(
    text=st.text() | st.text(" ▁aeht.\r\n", max_size=60) | st.text(" a", max_size=90)
)
def test_count_matches_sentencepiece_for_arbitrary_text(counter, library, text):
    assert counter.count(text) == len(library.encode(text))


def test_counts_tokens_for_edge_case_rows(spark, model_file, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "unbroken" * 30_000, "many words " * 200_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), model_file
    )
    expected = [(doc_id, len(library.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert_conflicting_columns_preserved(counts_df)
    assert count_tokens(documents(spark, []), model_file).collect() == []


def test_highest_scoring_pair_merges_first_with_leftmost_tiebreak():
    char_scores = dict.fromkeys(" abcd", -9.0)
    assert (
        MergeCounter(char_scores | {"bc": -1.0, "ab": -2.0, "cd": -3.0}).count("abcd")
        == 4
    )
    assert (
        MergeCounter(char_scores | {"bc": -1.0, "ab": -1.0, "cd": -3.0}).count("abcd")
        == 3
    )


def test_word_merges_are_cached_regardless_of_trailing_characters(
    model_file, library, monkeypatch
):
    counter = MergeCounter.from_model(model_file)
    merged_runs = []
    original_merges = counter._merges
    monkeypatch.setattr(
        counter, "_merges", lambda run: merged_runs.append(run) or original_merges(run)
    )
    text = "lift lift, lift. lift?! lift2 lift.\nStairs lift\tStairs"
    assert counter.count(text) == len(library.encode(text))
    assert [run for run in merged_runs if "lift" in run or "Stairs" in run] == [
        " lift",
        "Stairs",
    ]


@settings(max_examples=500, deadline=None)
@given(
    pieces=st.dictionaries(
        st.from_regex(r" {0,2}[ab1.^\]\\\n-]{0,3}", fullmatch=True), st.integers(0, 5)
    ),
    text=st.text(" ab1.^]\\\n-é", min_size=1, max_size=40),
)
def test_splitting_into_runs_preserves_merges_for_any_vocabulary(pieces, text):
    counter = MergeCounter(dict.fromkeys(" ab1.^]\\\n-", -9.0) | pieces)
    text = text + "".join(pieces)
    assert counter.count(text) == counter._symbols(" " + text) - counter._merges(
        " " + text
    )


def test_rejects_pieces_that_span_words():
    with pytest.raises(ValueError, match="span words"):
        MergeCounter({" ": 0.0, "a": 0.0, "a a": 0.0})


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_WORDS", 10)
    cache = WordCache(len)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 10
    assert max(cache.values()) <= WordCache.MAX_WORD_LENGTH
