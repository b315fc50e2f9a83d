"""Tests that a small incremental batch only reads and rewrites the affected partitions."""

import pytest

from tests.compare import assert_matches_sql, get_reference_sql
from tests.faults import unreadable
from tests.tables import append_parquet_file, ts, request, write_tables
from wardlens.plans import maintenance
from wardlens.sources import inputs
from wardlens.sources.incremental import KEYS_PER_RANGE
from wardlens.streaming import monitors, operations


def change(month, version, status):
    """Build a request update. Each month maps to its own key-range partition and its own time partition."""
    event_time = ts(f"2024-{month:02d}-15 {version:02d}:00")
    timestamps = {
        "created_date": event_time,
        "updated_at": event_time,
        "received_at": ts(f"2025-{version:02d}-01"),
    }
    return request(
        month * KEYS_PER_RANGE,
        update_id=month * 100 + version,
        status=status,
        **timestamps,
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.stream_borough_shares, inputs.UPDATES),
        (operations.stream_open_to_close, inputs.UPDATES),
        (operations.stream_outage_episodes, inputs.REQUESTS),
        (maintenance.incremental_clean_refresh, inputs.UPDATES),
    ],
)
def test_untouched_partitions_are_neither_read_nor_rewritten(
    spark, tmp_path, job, table
):
    def list_untouched_files():
        june_partitions = {"part=6", f"part={2024 * 12 + 5}"}
        return {
            path
            for path in tmp_path.glob("out/**/part=*/*.parquet")
            if path.parent.name not in june_partitions
        }

    data_dir = write_tables(
        tmp_path, **{table: [change(month, 1, "Open") for month in range(1, 7)]}
    )
    job(spark, data_dir, f"{tmp_path}/out")
    files_before = list_untouched_files()
    append_parquet_file(tmp_path, table, [change(6, 2, "Closed")])
    with unreadable(files_before):
        result_df = job(spark, data_dir, f"{tmp_path}/out")
    assert list_untouched_files() == files_before
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)
