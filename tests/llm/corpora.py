"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.literals import create_arrow_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  Words ",
    "12345 67,8 %",
    "ÉCOLE İstanbul ΟΔΟΣ straße ǅ J\u030c e\u0301 \u0301x ﬁn",
    "no\u00a0break\u2003space\u0085next\u2028line\x1cfield\0nul",
    "漢字かな交じり文 🙂🙂 𓀀 नमस्ते",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "▁marked ▁▁ word▁ " + " " * 37 + "x",
    "isn't it's DON'T 'tis rock'n'roll end.' (a)!, b-c",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc digest lines line position words fingerprint bucket component leader leads removed prediction best "
    "stem_host prefix source id order segment place count ends departure paths draw _key_hash _slice a.b"
).split()


def words(rng: random.Random, count: int, alphabet: str = ascii_lowercase) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: Sequence[str], num_edits: int = 1
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` words replaced at random."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = words(rng, 1)[0]
    return edited


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_arrow_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` that ``df`` does not already have."""
    return df.select(
        "*",
        *[
            lit("theirs").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ]
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert {
        row[name] for row in result.collect() for name in CONFLICTING_COLUMN_NAMES
    } == {"theirs"}


def brute_force_components(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each node to its connected component using an all-pairs comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
