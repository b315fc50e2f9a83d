"""Language identification with string kernels: kernel ridge regression on Nystroem landmarks.

The kernel of two texts is the number of character n-grams they share, over all lengths up to a limit, divided by the
geometric mean of their n-gram counts (the blended-spectrum presence kernel of Ionescu, Popescu and Cahill, 2014).
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from wardlens.llm.rows import unwrap_rows, wrap_rows
from wardlens.llm.tasks import map_rows, map_values
from wardlens.workspace import materialize

UNDETERMINED = "und"

_SEPARATOR, _MARK, _LETTER = range(3)
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CELLS_PER_PRODUCT = 1 << 20
_ROWS_PER_UPDATE = 256
_TRAINING_TASKS = 12


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest regression model, with the landmark matrix premultiplied into the coefficients.

    The kernel matrix of a batch is ``presence @ landmarks.T``, and multiplying by the coefficients gives the outputs.
    ``weights`` is ``landmarks.T @ coefficients``, with one row per n-gram in the sorted landmark vocabulary ``grams``.
    """

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def outputs(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the regression outputs for a batch of texts with a single matrix multiplication."""
        presence = np.zeros((len(ngram_sets), len(self.grams)), np.float32)
        for row, ngrams in zip(presence, ngram_sets):
            row[_vocabulary_indices(self.grams, ngrams)] = 1 / np.sqrt(
                max(len(ngrams), 1)
            )
        return presence @ self.weights

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Return each text's predicted language and score, which is that language's share of all positive outputs."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        results = []
        batch_size = max(1, _CELLS_PER_PRODUCT // len(self.grams))
        for start in range(0, len(texts), batch_size):
            ngram_sets = [
                ngram_hashes(text, self.longest_gram)
                for text in texts[start : start + batch_size]
            ]
            outputs = self.outputs(ngram_sets).astype(np.float64)
            clipped_outputs = outputs.clip(min=0)
            scores = clipped_outputs.max(axis=1) / clipped_outputs.sum(axis=1).clip(
                min=sys.float_info.min
            )
            for ngrams, best_index, score in zip(
                ngram_sets, outputs.argmax(axis=1), scores.round(4).tolist()
            ):
                results.append(
                    (self.languages[best_index], score)
                    if len(ngrams)
                    else (UNDETERMINED, 0.0)
                )
        return results


def train_language_model(
    labeled_docs: DataFrame,
    sample_rows: int = 12_000,
    landmarks: int = 512,
    max_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a one-vs-rest classifier that predicts ``lang`` from ``text``.

    At most ``sample_rows`` untruncated texts are sampled by hash, with an equal quota per language. The ``landmarks``
    are the first of these texts, also untruncated, so model size depends on their distinct n-grams, not corpus size.
    Rows with a null label or no letters are ignored, and duplicate rows count once. If there are no valid rows,
    the model has no languages.
    """
    sample, languages = _sample_training_rows(labeled_docs, sample_rows, landmarks)
    if not languages:
        return LanguageModel(
            (), max_ngram, np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
        )

    def extract_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((ngram_hashes(text, max_ngram).tobytes(),) for (text,) in rows)

    landmark_texts = sample.filter(col("place") <= landmarks // len(languages)).select(
        "text"
    )
    landmark_ngrams = sorted(
        map_rows(landmark_texts, extract_ngrams, "grams binary").collect()
    )
    basis = _LandmarkMatrix(
        [np.frombuffer(ngrams, np.uint32) for (ngrams,) in landmark_ngrams]
    )
    basis_bc = labeled_docs.sparkSession.sparkContext.broadcast(basis)

    def accumulate_normal_equations(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield one partition's partial sum of ``K.T @ [K, Y]``, for kernel matrix K and one-vs-rest targets Y."""
        sums = None
        examples = (
            (
                basis_bc.value.kernel(ngram_hashes(text, max_ngram)),
                languages.index(lang),
            )
            for lang, text in rows
        )
        while batch := list(islice(examples, _ROWS_PER_UPDATE)):
            kernels, labels = map(np.array, zip(*batch))
            update = kernels.T @ np.hstack([kernels, np.eye(len(languages))[labels]])
            sums = update if sums is None else sums + update
        if sums is not None:
            yield (sums.tobytes(),)

    training_rows = sample.select("lang", "text").repartition(_TRAINING_TASKS)
    partial_sums = sorted(
        map_rows(training_rows, accumulate_normal_equations, "sums binary").collect()
    )
    sums = sum(np.frombuffer(partial_sum) for (partial_sum,) in partial_sums).reshape(
        len(basis.sizes), -1
    )
    gram_matrix, targets = np.hsplit(sums, [len(basis.sizes)])
    return LanguageModel(
        languages, max_ngram, basis.grams, basis.solve(gram_matrix, targets, ridge)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text`` only.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    A text that shares no n-grams with any landmark scores 0. Ties go to the first language in alphabetical order.
    Duplicate rows are each scored, empty input returns no rows, and existing columns with these names are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_values(
        docs.sparkSession,
        lambda texts: model_bc.value.predict(texts),
        col("text"),
        "lang_pred string, score double",
    )
    predicted = wrap_rows(docs, prediction.alias("prediction")).select(
        "row", "prediction.*"
    )
    return unwrap_rows(predicted, ["lang_pred", "score"])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.55
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score at least ``min_score`` for one of the model's languages.

    An even mix of two languages scores about 0.5, so the default requires a clear majority.
    If the model has no languages, only texts that are null or have no letters are filtered out.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_docs = identify_languages(wrap_rows(docs, col("text")), model)
    return unwrap_rows(
        scored_docs.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def ngram_hashes(text: str | None, max_ngram: int) -> np.ndarray:
    """Return the sorted, distinct character n-gram hashes of the lowercased text, with one space around each word."""
    codepoints = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    char_classes = _build_character_class_table()[codepoints]
    if char_classes.max() != _LETTER:
        return codepoints[:0]
    in_word = char_classes != _SEPARATOR
    codepoints = np.where(in_word, codepoints, _SPACE)[
        in_word | np.concatenate([[True], in_word[:-1]])
    ]
    hashes = codepoints * _HASH_MULTIPLIER
    hashes_by_length = [hashes[codepoints != _SPACE]]
    for offset in range(1, max_ngram):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + codepoints[offset:]
        ) * _HASH_MULTIPLIER
        hashes_by_length.append(hashes)
    ngrams = np.sort(np.concatenate(hashes_by_length))
    return ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]


class _LandmarkMatrix:
    """Sparse landmark presence matrix in CSR layout: each row holds a landmark's n-gram indices into ``grams``."""

    def __init__(self, ngram_sets: list[np.ndarray]):
        ngram_sets = [ngrams for ngrams in ngram_sets if len(ngrams)]
        self.grams, self.columns = np.unique(
            np.concatenate(ngram_sets), return_inverse=True
        )
        self.sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel between one text and each landmark."""
        presence = np.zeros(len(self.grams), np.uint8)
        presence[_vocabulary_indices(self.grams, ngrams)] = 1
        overlap_counts = np.add.reduceat(
            presence[self.columns], self.starts, dtype=np.uint32
        )
        return overlap_counts / np.sqrt(self.sizes * max(len(ngrams), 1))

    def solve(
        self, gram_matrix: np.ndarray, targets: np.ndarray, ridge: float
    ) -> np.ndarray:
        """Fit ridge regression in the Nystroem feature space and return a weight per n-gram and language."""
        kernels = np.array(
            [
                self.kernel(self.grams[columns])
                for columns in np.split(self.columns, self.starts[1:])
            ]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(kernels)
        above_tolerance = eigenvalues > 1e-8 * eigenvalues.max()
        projection = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )
        regularized_gram = projection.T @ gram_matrix @ projection + ridge * np.eye(
            projection.shape[1]
        )
        coefficients = projection @ np.linalg.solve(
            regularized_gram, projection.T @ targets
        )
        weights = np.zeros((len(self.grams), targets.shape[1]))
        for columns, row in zip(np.split(self.columns, self.starts[1:]), coefficients):
            weights[columns] += row / np.sqrt(len(columns))
        return weights.astype(np.float32)


def _sample_training_rows(
    docs: DataFrame, sample_rows: int, landmarks: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return a stratified sample of distinct valid rows, ranked per language in ``place``, and the sorted languages."""
    valid_docs = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    valid_docs = valid_docs.withColumn("draw", xxhash64("text")).filter(
        col("text").rlike(r"\p{L}")
    )
    max_languages = min(landmarks, sample_rows)
    counts = dict(
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(
            "each language needs at least one landmark and one sampled row"
        )
    if not counts:
        return valid_docs, ()

    # Downsample each language to slightly above its quota first, so that only the sample is shuffled.
    quota = sample_rows // len(counts)
    fractions = map_from_arrays(
        lit(list(counts)),
        lit([(1.2 * quota + 20) / count for count in counts.values()]),
    )
    downsampled = valid_docs.filter(
        col("draw") / 2.0**64 + 0.5 <= fractions[col("lang")]
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = materialize(
        downsampled.withColumn("place", rank).filter(col("place") <= quota)
    )
    return sample, tuple(sorted(counts))


def _vocabulary_indices(vocabulary: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of ``ngrams`` in the sorted ``vocabulary``, skipping out-of-vocabulary n-grams."""
    indices = np.searchsorted(vocabulary[:-1], ngrams)
    return indices[vocabulary[indices] == ngrams]


@cache
def _build_character_class_table() -> np.ndarray:
    char_classes = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (char_classes.get(category[0], _SEPARATOR) for category in categories), np.uint8
    )
