"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    with_conflicting_columns,
    words,
)
from tests.tables import read_rows
from wardlens.literals import create_arrow_df
from wardlens.llm import hamming, queries
from wardlens.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    pigeonring_filter,
)


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hash_counts = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    votes = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(shingles))


def reference_groups(rows, max_distance=3):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(
        {value for _, value in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )
    docs_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in docs_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def collect_unsigned_groups(groups):
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert_same_rows(queries.near_duplicate_documents(spark, corpus_dir), expected_hex)


@pytest.mark.usefixtures("large_scale_joins")
def test_handles_chains_dense_clusters_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BUCKET_ROWS", 40)
    rng = random.Random(1)
    base, chain = words(rng, 500), [words(rng, 500)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1]))
    texts = [
        " ".join(text)
        for text in [*chain, *(replace_random_words(rng, base) for _ in range(150))]
    ]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, "long text " * 100_000, "long text " * 99_999]
        )
    ]
    rows += [
        rows[0],
        (3, "another text under one id"),
        (None, texts[5]),
        (None, "nameless and alone"),
    ]
    assert_same_rows(
        collect_unsigned_groups(
            near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
        ),
        reference_groups(rows),
    )


def test_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(2)
    long_text = " ".join(words(rng, 3000))
    short_text = " ".join(words(rng, 30))
    rows = [
        (5, long_text),
        (5, long_text),
        (9, long_text + " more"),
        (None, long_text),
        (7, short_text),
        (2, None),
        (3, ""),
        (None, "alone"),
    ]
    result = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        result.select("doc_id", "text"),
        [(5, long_text), (7, short_text), (2, None), (None, "alone")],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_pigeonring_filter_has_no_false_negatives(max_distance):
    rng = random.Random(3)
    xor_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance)))
        for _ in range(3000)
    ]
    differences = np.array(xor_masks, np.uint64)
    matches = [
        pigeonring_filter(differences, np.full(3000, start), max_distance)
        for start in range(max_distance + 1)
    ]
    assert len(np.unique(np.concatenate(matches))) == 3000


def test_pigeonring_filter_prunes_pairs_sharing_only_one_segment():
    differences = (
        np.random.default_rng(0).integers(0, 2**48, 10_000, dtype=np.uint64) << 16
    )
    assert len(pigeonring_filter(differences, np.zeros(10_000, int), 3)) == 0


def test_splits_oversized_buckets_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BUCKET_ROWS", 30)
    rng = random.Random(4)
    values = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 4), 3)) - 2**63
        for _ in range(300)
    }
    buckets = defaultdict(set)
    fingerprints = create_arrow_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    for row in hamming.pigeonhole_buckets(fingerprints, 64, 3).collect():
        buckets[row.bucket].add(row.fingerprint)
    assert max(map(len, buckets.values())) <= 30
    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    assert {
        (a, b) for a, b in combinations(sorted(values), 2) if (a ^ b).bit_count() <= 3
    } <= candidate_pairs
