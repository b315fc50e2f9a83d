"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import time

import pytest

from tests.compare import assert_same_rows
from tests.tables import append_parquet_file, ts, request, write_tables
from wardlens.sources import inputs
from wardlens.streaming import monitors, monitors_sql, operations, operations_sql

# (job, reference SQL, input table, last table published in each micro-batch)
STREAMS = [
    (
        monitors.stream_borough_shares,
        monitors_sql.STREAM_BOROUGH_SHARES,
        inputs.UPDATES,
        "current",
    ),
    (
        monitors.stream_daily_volume,
        monitors_sql.STREAM_DAILY_VOLUME,
        inputs.UPDATES,
        "counts",
    ),
    (monitors.stream_hotspots, monitors_sql.STREAM_HOTSPOTS, inputs.UPDATES, "leaders"),
    (
        monitors.stream_quality_monitor,
        monitors_sql.STREAM_QUALITY_MONITOR,
        inputs.UPDATES,
        "report",
    ),
    (
        operations.stream_site_dispatch,
        operations_sql.STREAM_SITE_DISPATCH,
        inputs.UPDATES,
        "routes",
    ),
    (
        operations.stream_outage_episodes,
        operations_sql.STREAM_OUTAGE_EPISODES,
        inputs.REQUESTS,
        "episodes",
    ),
    (
        operations.stream_open_to_close,
        operations_sql.STREAM_OPEN_TO_CLOSE,
        inputs.UPDATES,
        "timings",
    ),
]


def test_late_arriving_request_merges_two_episodes(spark, tmp_path):
    first_ts, second_ts, late_ts, after_gap_ts = map(
        ts, ("2024-01-01", "2024-01-05", "2024-01-03", "2024-01-07 00:00:00.000001")
    )
    data_dir = write_tables(
        tmp_path,
        service_requests=[
            request(1, created_date=created)
            for created in (first_ts, second_ts, after_gap_ts)
        ],
    )
    assert (
        operations.stream_outage_episodes(spark, data_dir, f"{tmp_path}/out").count()
        == 3
    )
    append_parquet_file(tmp_path, inputs.REQUESTS, [request(2, created_date=late_ts)])
    episodes = operations.stream_outage_episodes(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        episodes.drop("bbl"),
        [(first_ts, second_ts, 2), (after_gap_ts, after_gap_ts, 1)],
    )
