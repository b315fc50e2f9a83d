"""Tests that a Bloom-filtered join matches a regular join and shuffles few unmatched rows."""

import pytest

from tests.compare import assert_same_rows
from wardlens.literals import create_arrow_df
from wardlens.llm import sparse_join as sparse
from wardlens.operators import joins

NATIVE = True

pytestmark = pytest.mark.usefixtures("large_scale_joins")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, how):
    monkeypatch.setattr(sparse, "FILTER_CELLS", 2)
    df = create_arrow_df(
        spark,
        [(key, f"row {key}") for key in [*range(200), 3, 3, 4, 4, None]],
        "key long, text string",
    )
    lookup_df = create_arrow_df(
        spark,
        [(key, 1) for key in [*range(0, 150, 3), 6, 999, None]],
        "key long, value int",
    )
    expected_df = df.join(lookup_df, "key", how)
    result_df = sparse.sparse_join(df, lookup_df, ["key"], how).select(
        expected_df.columns
    )
    assert_same_rows(result_df, list(map(tuple, expected_df.collect())))


def test_most_unmatched_rows_bypass_shuffle(spark, monkeypatch):
    shuffled_counts, skew_join = [], joins.skew_join

    def counting_join(df, *args):
        shuffled_counts.append(df.count())
        return skew_join(df, *args)

    monkeypatch.setattr(joins, "skew_join", counting_join)
    monkeypatch.setattr(sparse, "FILTER_CELLS", 200)
    assert (
        sparse.sparse_join(
            spark.range(20_000), spark.range(1000), ["id"], "left_anti"
        ).count()
        == 19_000
    )
    assert 1000 <= shuffled_counts[0] < 1500
