"""Test line deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter
from contextlib import suppress
from functools import cache
from pathlib import Path

import duckdb
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, split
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
from wardlens.llm import hamming, line_circles, line_similarity, queries
from wardlens.llm.edit_distance import is_edit_similar
from wardlens.llm.line_dedup import dedup_lines
from wardlens.llm.line_similarity import fingerprint_bands
from wardlens.operators import joins

NATIVE = True


def normalise_line(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


@cache
def plain_fingerprint(line):
    non_numeric_words = [word for word in line.split() if word[0] not in "0123456789"]
    features = (
        non_numeric_words
        if len(" ".join(non_numeric_words)) >= 0.8 * len(line)
        else line.split()
    )
    hashes = {xxh64_intdigest(word.encode(), 42) for word in features}
    return sum(
        1 << bit
        for bit in range(63)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def similar(left, right):
    single_byte_map = {ord(char): 33 + i for i, char in enumerate(set(left + right))}
    texts = [text.translate(single_byte_map) for text in (left, right)]
    return 5 * duckdb.execute("SELECT levenshtein(?, ?)", texts).fetchall()[0][
        0
    ] <= max(len(left), len(right))


@cache
def numbered_grams(line, size):
    counts = Counter(line[i : i + size] for i in range(len(line) - size + 1))
    return {
        f"{ngram}{occurrence}"
        for ngram, count in counts.items()
        for occurrence in range(count)
    }


def may_be_similar(left, right):
    """Prefilter with no false negatives: an edit changes the length by at most one and affects at most n n-grams."""
    max_edits = max(len(left), len(right)) // 5
    lower_bounds = (
        len(numbered_grams(left, size) - numbered_grams(right, size)) / size
        for size in (3, 4)
    )
    return abs(len(left) - len(right)) <= max_edits and all(
        bound <= max_edits for bound in lower_bounds
    )


def reference_dedup(rows):
    def is_near_duplicate(left, right):
        return may_be_similar(left, right) and similar(left, right)

    components = brute_force_components(
        {normalise_line(line) for _, text in rows for line in text.split("\n")} - {""},
        is_near_duplicate,
    )
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if normalise_line(line) not in seen:
                retained_lines.append(line)
                seen |= components.get(normalise_line(line), set())
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_same_rows(queries.deduplicated_lines(spark, data_dir), reference_dedup(rows))


@pytest.mark.usefixtures("large_scale_joins")
def test_handles_clusters_chains_and_reordered_words(spark, monkeypatch):
    monkeypatch.setattr(hamming, "BUCKET_ROWS", 50)
    rng = random.Random(1)
    base, chain = words(rng, 60), [words(rng, 80)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1]))
    # Permutations share a fingerprint, but only lines with the same word order are similar.
    permutations = [rng.sample(base, len(base)) for _ in range(6)]
    lines = [
        *chain,
        *(replace_random_words(rng, base) for _ in range(150)),
        *permutations,
        *(perm + perm[:2] for perm in permutations),
    ]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::40]))) for doc_id in range(40)
    ]
    expected = list(reference_dedup(rows))
    assert 80 < sum(removed for *_, removed in expected) < len(lines) - 7
    assert_same_rows(dedup_lines(documents(spark, rows)), expected)


def test_removes_near_duplicates_regardless_of_length_or_fingerprint_distance(spark):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(5)
    originals = [words(rng, count) for count in (8, 12, 20, 57, 300) for _ in range(6)]
    pairs = [
        (" ".join(line), " ".join(replace_random_words(rng, line, len(line) // 8)))
        for line in originals
    ]
    for size in (5, 9, 10, 12, 14, 15, 20, 26, 31, 32, 64, 79, 80, 400):
        line = "".join(
            rng.choices("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏", k=size)
        )
        pairs.append(
            (line, "".join("x" if i % 20 == 2 else char for i, char in enumerate(line)))
        )
        pairs.append((line[::-1], line[::-1] + "y" * (size // 4)))
    pairs.append(("abcdefghij", "abcxefgyij"))
    assert all(similar(*pair) for pair in pairs)
    first, second = ("\n".join(lines) for lines in zip(*pairs))
    assert_same_rows(
        dedup_lines(documents(spark, [(1, first), (2, second)])),
        [(1, first, 0), (2, "", len(pairs))],
    )


def test_passage_search_scans_once_when_duplicate_lines_exceed_broadcast_limit(
    spark, monkeypatch
):
    plans = []
    original_fn = line_similarity.overlapping_lines

    def record_plan(sketches, *args):
        plans.append(sketches._jdf.queryExecution().optimizedPlan().toString())
        return original_fn(sketches, *args)

    monkeypatch.setattr(line_similarity, "overlapping_lines", record_plan)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result = dedup_lines(documents(spark, [(1, "Same\nOne"), (2, "Two\nsame")]))
    assert_same_rows(result, [(1, "Same\nOne", 0), (2, "Two", 1)])
    assert [plan.count("posexplode(split(") for plan in plans] == [1]


def get_shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_searches_clean_up_shuffle_files_without_garbage_collection(spark, monkeypatch):
    rng = random.Random(6)
    rows = [
        (doc_id, "\n".join(" ".join(words(rng, 30)) for _ in range(100)))
        for doc_id in range(50)
    ]
    docs, retained_dfs = documents(spark, rows), []
    original_checkpoint = type(docs).checkpoint

    def retain_and_checkpoint(df):
        retained_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", retain_and_checkpoint)
    existing_files = get_shuffle_file_sizes(spark)
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert_same_rows(dedup_lines(docs), [(*row, 0) for row in rows])
    assert (
        sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in existing_files
        )
        < 50_000
    )
    assert spark.conf.get(config_key) == "false"


def test_text_lookup_avoids_shuffle_for_small_pair_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    texts = spark.range(2_000_000).select(
        col("id").alias("line"), col("id").cast("string").alias("text")
    )
    pairs = line_circles.with_texts(
        create_arrow_df(spark, [(1, 2), (2, 7)], "a long, b long"), texts, "a", "b"
    )
    assert (
        "Exchange hashpartitioning"
        not in pairs._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        pairs.select("a", "b", "text_a", "text_b"), [(1, 2, "1", "2"), (2, 7, "2", "7")]
    )


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the columns and estimated size in bytes of each DataFrame marked for broadcast."""
    calls, original_broadcast = [], broadcast

    def record_broadcast(df):
        calls.append((df.columns, joins.estimate_total_bytes(df)))
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    return calls


def test_candidate_texts_are_not_broadcast_through_driver(spark, broadcasts):
    # The lines and their corrupted copies are synthetic test data.
    rng = random.Random(7)
    lines = [words(rng, 200) for _ in range(400)]
    original, edited = (
        "\n".join(
            " ".join(replace_random_words(rng, line, num_edits)) for line in lines
        )
        for num_edits in (0, 3)
    )
    result = dedup_lines(documents(spark, [(1, original), (2, edited)]))
    assert_same_rows(result, [(1, original, 0), (2, "", len(lines))])
    assert [columns for columns, size in broadcasts if size > len(original)] == []


def test_lookup_exceeding_its_broadcast_budget_uses_shuffle_join(
    spark, monkeypatch, broadcasts
):
    df, lookup = spark.range(200), spark.range(100)
    monkeypatch.setattr(
        joins, "BROADCAST_BYTES", 2 * joins.estimate_total_bytes(lookup)
    )
    with joins.sharing_broadcasts(4):
        assert_same_rows(
            joins.lookup_join(df, lookup, ["id"]), [(i,) for i in range(100)]
        )
        assert joins.prefilter_by_keys(df, lookup) is df
    assert broadcasts == []
    joins.lookup_join(df, lookup, ["id"])
    assert len(broadcasts) == 1


def test_handles_known_examples_and_edge_cases(spark):
    notice = "Copyright {} by the Made-Up Press. All rights reserved."
    long_line = " ".join(words(random.Random(2), 150_000))
    cases = [
        (
            1,
            f"First.\n\n---\n{notice.format(2019)}\nfirst",
            f"First.\n\n---\n{notice.format(2019)}",
            1,
        ),
        (
            2,
            f"{notice.format(2024).upper()}\r\n\n---\nTotal 17\nTotal 4096\n",
            "\n---\nTotal 17\nTotal 4096\n",
            1,
        ),
        (3, "FIRST!", "", 1),
        *[(4, "Twice\nfirst", "Twice", 1)] * 600,
        (None, "twice\nNameless", "Nameless", 1),
        (5, long_line, long_line, 0),
        (6, long_line[:500_000] + long_line[503_000:], "", 1),
        *[(doc_id, text, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)],
    ]
    result = dedup_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    )
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_simhash_votes_are_exact_at_every_counter_width(spark):
    lines = [
        " ".join(f"w{i}" for i in range(size))
        for size in (1, 2, 126, 127, 128, 511, 512, 5000)
    ]
    df = create_arrow_df(spark, [(line,) for line in lines], "line string").withColumn(
        "words", split("line", " ")
    )
    fingerprints = fingerprint_bands(df, 0.8).groupBy("line").agg(bit_or("bits"))
    assert_same_rows(fingerprints, [(line, plain_fingerprint(line)) for line in lines])


def test_edit_similarity_is_exact_at_threshold_and_after_long_insertion(spark):
    text = " ".join(words(random.Random(3), 400))[:2000]
    cases = [
        ("abcdefghij", "abcdefghxy", True),
        ("abcdefghij", "abcdefgxyz", False),
        (text, "#" * 500 + text, True),
        (text, "#" * 501 + text, False),
        (text, text[::-1], False),
    ]
    pairs = create_arrow_df(
        spark, [case[:2] for case in cases], "one string, other string"
    )
    assert_same_rows(
        pairs.withColumn("similar", is_edit_similar(col("one"), col("other"), 0.8)),
        cases,
    )


def test_edit_similarity_matches_reference_levenshtein(spark):
    rng = random.Random(4)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 12)):
            start = rng.randrange(len(text) + 1)
            size = rng.randint(0, len(text) // 12 + 1)
            text = (
                text[:start]
                + "".join(rng.choices("abé ", k=rng.randint(0, size + 1)))
                + text[start + size :]
            )
        return text

    texts = [
        "".join(rng.choices("abé ", k=rng.choice([0, 5, 40, 900]))) for _ in range(200)
    ]
    cases = [
        (text, edited, similar(text, edited))
        for text in texts
        for edited in [apply_random_edits(text)]
    ]
    assert 40 < sum(is_similar for *_, is_similar in cases) < 160
    pairs = create_arrow_df(
        spark, [case[:2] for case in cases], "one string, other string"
    )
    assert_same_rows(
        pairs.withColumn("similar", is_edit_similar(col("one"), col("other"), 0.8)),
        cases,
    )
