"""Tests that top-k vector search matches brute-force scoring."""

import math
from itertools import combinations
from operator import mul

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from wardlens.literals import create_arrow_df
from wardlens.llm import queries, queries_sql
from wardlens.llm.cover_tree import LEVEL_RATIO, CoverTree, DualTreeSearch
from wardlens.llm.vector_search import quantise_embeddings, top_inner_products


def brute_force_top_k(query_vectors, corpus_vectors, k):
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in corpus_vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def embeddings(spark, rows):
    return create_arrow_df(spark, rows, "vec_id long, embedding array<float>")


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus_dir),
        queries_sql.NEAREST_VECTORS,
        corpus_dir,
    )


def test_multi_block_search_handles_ties_skew_and_duplicates(spark):
    points = np.random.default_rng(1).integers(-3, 4, (900, 3)).tolist()
    rows = [
        (vec_id, [3, 3, 3] if vec_id % 3 == 0 else point)
        for vec_id, point in enumerate(points, -20)
    ]
    rows += [(1001, [9, 9, 9])] * 3 + [(1002, [-5]), (1010, []), (1010, [])]
    vectors_df = with_conflicting_columns(
        create_arrow_df(spark, rows, "vec_id long, vector array<long>")
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=7, block_values=300
    )
    query_vectors = {vec_id: vector for vec_id, vector in rows if vec_id % 5 == 0}
    assert_same_rows(result_df, brute_force_top_k(query_vectors.items(), rows, 7))


def test_invalid_vectors_are_excluded(spark):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (150, [math.nan, 1.0]),
        (2, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = quantise_embeddings(
        embeddings(spark, [(0, [0.5, -0.001]), (1, [0.999, 1.0]), *invalid_rows])
    )
    assert_same_rows(
        top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df),
        [(0, 1, 1, 128 * 255 - 256)],
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    single_df = quantise_embeddings(embeddings(spark, [(0, [1.0])]))
    empty_df = quantise_embeddings(embeddings(spark, []))
    assert [
        top_inner_products(*dfs).collect()
        for dfs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [[], [], []]


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    points = np.random.default_rng(2).integers(-500, 500, (600, 3))
    tree = CoverTree(np.arange(600), points, leaf_points=4)
    for node in np.arange(len(tree.radius))[:, None]:
        members, children, radius = (
            tree.members(node),
            tree.children(node),
            tree.radius[node][0],
        )
        assert np.linalg.norm(
            points[members] - points[tree.centre[node]], axis=1
        ).max() == pytest.approx(radius)
        if len(children):
            assert sorted(tree.members(children)) == sorted(members)
            assert tree.centre[node] in tree.centre[children]
            assert tree.radius[children].max() <= radius / LEVEL_RATIO
            centres = points[tree.centre[children]]
            assert all(
                math.dist(*pair) > radius / LEVEL_RATIO
                for pair in combinations(centres, 2)
            )


@pytest.mark.parametrize("scale", [1, 300_000])
def test_search_prunes_clustered_data_and_stays_exact(scale):
    rng = np.random.default_rng(3)
    clusters = rng.integers(-1000, 1000, (30, 4)).repeat(100, axis=0)
    points = (clusters + rng.integers(-20, 20, (3000, 4))) * scale + 1
    ids = np.arange(3000)
    search = DualTreeSearch(
        CoverTree(ids[::20], points[::20], 4), CoverTree(ids, points, 16), k=5
    )
    actual = [
        row
        for batch in search.results()
        for row in zip(*(column.tolist() for column in batch))
    ]
    rows = list(enumerate(points.tolist()))
    assert_same_rows(
        actual,
        [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in brute_force_top_k(rows[::20], rows, 5)
        ],
    )
    assert search.scored_pairs < 0.1 * 150 * 3000


def test_raises_when_scores_overflow_int64():
    tree = CoverTree(np.arange(2), np.full((2, 2), 2**40))
    with pytest.raises(OverflowError):
        DualTreeSearch(tree, tree, 1)
