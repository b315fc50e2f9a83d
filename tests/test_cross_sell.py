"""Tests for cross-sell analysis of complaint types around a visit: intermediate result sizes and edge cases."""

import random
from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import ts, request, write_tables
from wardlens.operators import joins, timelines
from wardlens.plans import markets, markets_sql
from wardlens.workspace import materialize

START = ts("2020-03-01")


def test_requests_without_nearby_visit_are_counted_but_not_materialized(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(timelines, "materialize", materialize_spy)
    rows = [
        request(bbl="0"),
        *(request(bbl=str(lot), complaint_type="Damp") for lot in range(500)),
    ]
    result_df = markets.cross_sell_types(
        spark, write_tables(tmp_path, request_history=rows)
    )
    assert_same_rows(result_df, [("damp", 500, 1, 1, 1.0)])
    assert sum(df.count() for df in materialized_dfs) < 10


@pytest.mark.parametrize("rows_per_task", [1, joins.ROWS_PER_TASK])
def test_handles_nulls_duplicates_and_partially_overlapping_weeks(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(1)
    complaint_types = [
        None,
        "",
        " ",
        *(f"Type {i}" for i in range(30)),
        *["Elevator", "Old ELEVATOR"] * 6,
    ]
    timestamps = [
        START + timedelta(days=day, microseconds=micros)
        for day in range(200)
        for micros in (-1, 0, 1)
    ]
    rows = [
        request(
            bbl=rng.choice([None, "", "1", "1", "1", "01"]),
            complaint_type=rng.choice(complaint_types),
            created_date=rng.choice(timestamps) if i % 20 else None,
        )
        for i in range(900)
    ]
    data_dir = write_tables(tmp_path, request_history=rows + rows[::3])
    assert_matches_sql(
        markets.cross_sell_types(spark, data_dir),
        markets_sql.CROSS_SELL_TYPES,
        data_dir,
    )


def test_types_are_counted_with_null_rate_when_no_visits(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        request_history=[request(complaint_type="Damp")] * 2 + [request(bbl=None)],
    )
    assert_same_rows(
        markets.cross_sell_types(spark, data_dir), [("damp", 2, 0, 0, None)]
    )


@pytest.mark.parametrize(
    ("lookup_rows", "method"), [(10, "ShuffledHashJoin"), (10**12, "SortMergeJoin")]
)
def test_uses_shuffle_hash_join_only_for_small_lookup_partitions(
    spark, capsys, lookup_rows, method
):
    joins.shuffle_hash_join(
        spark.range(100), spark.range(10), ["id"], lookup_rows
    ).explain()
    assert method in capsys.readouterr().out
