"""Test language identification for held-out accuracy and against a set-based reference kernel."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)
from tests.tables import read_rows
from wardlens.literals import create_arrow_df
from wardlens.llm import queries
from wardlens.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    ngram_hashes,
    train_language_model,
)

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abcdeo", "bb": "mnopqe", "cc": "αβγδεζ"}


def generate_examples(count):
    rng = random.Random(1)
    return [
        (lang, " ".join(words(rng, 12, alphabet)))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(count)
    ]


def create_labelled_df(spark, rows):
    return create_arrow_df(spark, rows, "lang string, text string")


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus_dir, "documents")}
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )

    relabelled = when(crc32(col("doc_id").cast("string")) % 3 == 1, "xx").otherwise(
        col("lang")
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    docs.withColumn("lang", relabelled).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text):
        padded = f" {text} "
        return {
            padded[i : i + size]
            for size in range(1, 5)
            for i in range(len(padded) - size + 1)
        } - {" "}

    def kernel(texts, other_texts):
        rows = list(map(extract_ngrams, texts))
        columns = list(map(extract_ngrams, other_texts))
        return np.array(
            [[len(a & b) / np.sqrt(len(a) * len(b)) for b in columns] for a in rows]
        )

    rows = generate_examples(5)
    unseen = ["abc mno", "δεζ ab", "e"]
    texts = [text for _, text in rows]
    targets = np.eye(3).repeat(5, axis=0)
    expected = kernel(unseen, texts) @ np.linalg.solve(
        kernel(texts, texts) + 0.3 * np.eye(15), targets
    )
    model = train_language_model(create_labelled_df(spark, rows * 2), ridge=0.3)
    assert model.outputs([ngram_hashes(text, 4) for text in unseen]) == pytest.approx(
        expected, abs=1e-5
    )


def test_long_landmarks_are_not_truncated(spark):
    prefix = "same start " * 500
    model = train_language_model(
        create_labelled_df(
            spark, [("aa", prefix + "bcd dcb"), ("cc", prefix + "αβγ δεζ")]
        )
    )
    assert np.isin(ngram_hashes("αβγ δεζ", 4), model.grams).all()
    assert [lang for lang, _ in model.predict(["dcb", "δεζ"])] == ["aa", "cc"]


def test_handles_edge_cases(spark):
    invalid_rows = [(None, "abc"), ("zz", None), ("zz", "12 !")]
    model = train_language_model(
        with_conflicting_columns(
            create_labelled_df(spark, generate_examples(200) + invalid_rows)
        ),
        sample_rows=90,
        landmarks=30,
    )
    assert model.languages == ("aa", "bb", "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 %\n"),
        (4, "漢字"),
        (5, "ΑΒΓ δεζ"),
        (None, "1 " * 500_000 + "mnop qmn"),
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    predictions = identify_languages(docs, model)
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 0),
        (5, "cc", 1),
        (None, "bb", 1),
    ] * 2
    assert_same_rows(
        [
            (row.doc_id, row.lang_pred, round(row.score))
            for row in predictions.collect()
        ],
        expected,
    )
    assert_conflicting_columns_preserved(predictions)
    assert_same_rows(
        filter_by_language_score(docs, model),
        [row for row in docs.collect() if row.doc_id in (5, None)],
    )


def test_empty_training_set(spark):
    model = train_language_model(create_labelled_df(spark, []))
    docs = documents(spark, [(1, "words"), (2, "1"), (3, None)])
    assert {tuple(row[2:]) for row in identify_languages(docs, model).collect()} == {
        ("und", 0.0)
    }
    assert_same_rows(filter_by_language_score(docs, model), [(1, "words")])
    assert identify_languages(documents(spark, []), model).collect() == []
