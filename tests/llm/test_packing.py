"""Tests that packing preserves the tokenizer's token IDs and fills sequences using Harmonic bin packing."""

import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.tables import read_rows
from wardlens.llm import queries
from wardlens.llm.packing import (
    Piece,
    assemble_sequences,
    split_by_size_class,
    pack_harmonic_bins,
    pack_documents,
)
from wardlens.llm.token_ids import TextEncoder, ids_to_bytes


@pytest.fixture(scope="module")
def vocabulary():
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoder(library):
    return TextEncoder(library.to_str())


def encode_text(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def check_contiguous_lengths(pieces, group_col, offset_col):
    """Assert that each group's pieces are contiguous from offset 0 and return the total length per group."""
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[group_col]]
        assert piece.length > 0
        totals[piece[group_col]] += piece.length
    return totals


def test_query_packs_every_token_once_with_little_padding(spark, corpus_dir, library):
    ids = {
        row["doc_id"]: [*encode_text(library, row["text"]), 2]
        for row in read_rows(corpus_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert check_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(ids[piece.doc_id][piece.start : piece.start + piece.length])
        )
    sequence_lengths = check_contiguous_lengths(
        pieces, "sequence_id", "offset"
    ).values()
    assert max(sequence_lengths) <= 4096
    assert sum(sequence_lengths) >= 0.98 * 4096 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a long text, " * 30_000]),
        (None, "nameless"),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        end_id=2,
        capacity=64,
        classes=8,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect()
    }
    restored = defaultdict(bytes)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        restored[piece.doc_id] += sequences[piece.sequence_id].ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert restored == {
        doc_id: ids_to_bytes([*encode_text(library, text), 2]) for doc_id, text in rows
    }
    assert all(
        row.ids[4 * row.n_tokens :] == ids_to_bytes([7] * (64 - row.n_tokens))
        for row in sequences.values()
    )


def test_packing_keeps_duplicates_and_handles_empty_input(spark, vocabulary):
    assert (
        sum(
            row.length
            for row in pack_documents(
                documents(spark, [(1, "word")] * 5), vocabulary, 2
            ).collect()
        )
        == 10
    )
    assert pack_documents(documents(spark, []), vocabulary, 2).collect() == []


def test_class_k_bin_holds_k_pieces():
    lengths = [40, 30, 70, 34, 26, 33]
    bins = pack_harmonic_bins(
        [Piece(doc_id, 0, size, b"", size) for doc_id, size in enumerate(lengths)],
        100,
        8,
    )
    assert [[piece.length for piece in pieces] for pieces in bins] == [
        [70],
        [40, 34],
        [30, 26, 33],
    ]


@pytest.mark.parametrize(
    ("slack", "expected"),
    [(1, [100, 100, 73]), (0.1, [100, 100, 50, 23]), (0, [100, 100, 50, 20, 3])],
)
def test_slack_controls_split_points(slack, expected):
    assert [
        piece.length
        for piece in split_by_size_class(Piece(1, 0, 273, b"", 273), 100, 8, slack)
    ] == expected


def test_bins_respect_capacity_and_all_but_last_are_nearly_full():
    rng = random.Random(1)
    unsplit_docs = [
        Piece(doc_id, 0, size, b"", size)
        for doc_id in range(3000)
        for size in [int(2 ** rng.uniform(0, 14))]
    ]
    pieces = [
        piece
        for document in unsplit_docs
        for piece in split_by_size_class(document, 4096, 32, 0.04)
    ]
    bin_sizes = [
        sum(piece.length for piece in bin_pieces)
        for bin_pieces in pack_harmonic_bins(pieces, 4096, 32)
    ]
    assert sum(bin_sizes) == sum(document.length for document in unsplit_docs)
    assert 0.95 * 4096 <= min(bin_sizes[:-1]) <= max(bin_sizes) <= 4096


@settings(max_examples=1500, deadline=None)
@given(
    text=st.text()
    | st.text("aJÉßÿ×'s.,!-<|> \t\ň 1")
    | st.lists(st.sampled_from(EDGE_CASE_TEXTS[1:])).map("".join)
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, library, text):
    assert encoder.word_by_word
    assert encoder.encode(text.encode()) == ids_to_bytes(encode_text(library, text))


def test_whitespace_preserving_tokenizer_encodes_full_text():
    library = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    encoder = TextEncoder(library.to_str())
    assert all(
        encoder.encode(text.encode()) == ids_to_bytes(encode_text(library, text))
        for text in EDGE_CASE_TEXTS[1:]
    )
