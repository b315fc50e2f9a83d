"""Upsert cost tests: full rows are shuffled once, file counts stay low, and key skew does not change the result."""

import re
from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import ts, create_df, request, write_tables
from wardlens.operators import versions
from wardlens.plans import maintenance, maintenance_sql
from wardlens.sources import incremental, inputs
from wardlens.sources.incremental import KEYS_PER_RANGE, UpsertTable

LATER = ts("2025-05-01")


def delivery(key, **values):
    return request(
        key, **{"update_id": key, "received_at": LATER, "updated_at": LATER} | values
    )


@pytest.mark.usefixtures("large_scale_joins")
def test_latest_versions_are_written_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    shuffle_counts = []
    original_write = incremental.write_parquet

    def write_and_count_shuffles(df, *args):
        df.explain("formatted")
        shuffle_counts.append(
            len(
                re.findall(
                    r"\) Exchange\nInput .*resolution_description",
                    capsys.readouterr().out,
                )
            )
        )
        original_write(df, *args)

    monkeypatch.setattr(incremental, "write_parquet", write_and_count_shuffles)
    data_dir = write_tables(
        tmp_path,
        service_requests=map(request, range(20)),
        request_updates=map(delivery, range(10, 30)),
    )
    assert_matches_sql(
        maintenance.upsert_requests(spark, data_dir),
        maintenance_sql.UPSERT_REQUESTS,
        data_dir,
    )
    assert shuffle_counts == [1, 1]


@pytest.mark.usefixtures("large_scale_joins")
def test_interleaved_keys_do_not_write_one_file_per_task_and_partition(spark, tmp_path):
    num_ranges = 12
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [
        range_index * KEYS_PER_RANGE + offset
        for offset in range(30)
        for range_index in range(num_ranges)
    ]
    data_dir = write_tables(
        tmp_path,
        service_requests=map(request, keys),
        request_updates=map(delivery, keys),
    )
    result_df = maintenance.upsert_requests(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result_df, maintenance_sql.UPSERT_REQUESTS, data_dir)
    for version_dir in tmp_path.glob("out/current_requests/v*"):
        assert (
            num_ranges
            <= len(list(version_dir.rglob("*.parquet")))
            < num_ranges + num_tasks
        )


def test_upsert_stores_latest_versions_with_ties_duplicates_nulls_and_hot_keys(
    spark, tmp_path
):
    tied_rows = [
        request(key, descriptor=str(i), updated_at=None)
        for key in range(-5, 15)
        for i in range(4)
    ]
    hot_key_rows = [request(99, descriptor=str(i), status=None) for i in range(300)]
    update_rows = [
        delivery(key, descriptor=str(i), updated_at=None)
        for key in range(10, 25)
        for i in range(4)
    ]
    data_dir = write_tables(
        tmp_path,
        service_requests=tied_rows * 2 + hot_key_rows,
        request_updates=update_rows * 2,
    )
    maintenance.upsert_requests(spark, data_dir, f"{tmp_path}/out")

    source_df = inputs.updates(spark, data_dir).drop("received_at")
    source_df = source_df.unionByName(
        inputs.requests(spark, data_dir), allowMissingColumns=True
    )
    stored_df = UpsertTable(
        spark, f"{tmp_path}/out/current_requests", ["unique_key"]
    ).read()
    assert set(stored_df.columns) == {*source_df.columns, "action"}
    assert_same_rows(
        stored_df.select(source_df.columns),
        versions.get_latest_versions(source_df, maintenance.UPSERT_ORDER).collect(),
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_only_hot_keys_are_deduplicated_before_shuffle(spark, hot_key):
    hot_key_rows = [
        request(hot_key, descriptor=str(age), updated_at=LATER - timedelta(minutes=age))
        for age in range(300)
    ]
    other_rows = [request(key) for key in (1, 1, 2)]
    result_df = versions.deduplicate_hot_keys(
        create_df(spark, hot_key_rows + other_rows), ["updated_at"]
    ).select("unique_key", "descriptor")
    assert_same_rows(result_df, [(hot_key, "0"), (1, None), (1, None), (2, None)])
