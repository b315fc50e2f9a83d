"""Test that sketch estimates stay within their error bounds, even when the input exceeds sketch capacity."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from wardlens.operators import sketches
from wardlens.operators.cleaning import normalize_case
from wardlens.sources import inputs


@pytest.fixture(scope="module")
def crowded(spark, awkward_dir):
    """Return the edge-case history plus enough synthetic rows to exceed every sketch's capacity."""
    synthetic_df = spark.range(90_000).selectExpr(
        "make_timestamp_ntz(2020 + id % 2, 3, 8, 2, 30, 0) AS created_date",
        "created_date + make_dt_interval(0, 0, id * id % 99991, 0) AS closed_date",
        "IF(id % 3 = 0, 'a|b', 'c') AS complaint_type",
        "'LSO' AS agency",
        "string(id % 60001) AS bbl",
        "40 + IF(id % 2 = 0, floor(sqrt(id % 9000)), id % 30011) / 1000D AS latitude",
        "-74D AS longitude",
    )
    return (
        normalize_case(inputs.history(spark, awkward_dir))
        .select(*synthetic_df.columns)
        .union(synthetic_df)
    )


@pytest.fixture(scope="module")
def rows(crowded):
    return crowded.collect()


def test_percentiles_are_within_rank_error(crowded, rows):
    hours = defaultdict(list)
    for row in rows:
        if row.created_date and row.closed_date and row.closed_date >= row.created_date:
            for year in (row.created_date.year, None):
                hours[row.agency, year].append(
                    (row.closed_date - row.created_date).total_seconds() / 3600
                )
    result = sketches.approx_closing_percentiles(crowded).collect()
    assert {(row.agency, row.year): row.closed_requests for row in result} == {
        key: len(v) for key, v in hours.items()
    }
    for row in result:
        sorted_hours = sorted(hours[row.agency, row.year])
        n = row.closed_requests
        for quantile, estimate in (
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
            (0.99, row.p99_hours),
        ):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                sorted_hours[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_hours[max_rank - 1] + 1e-9
            )


def test_distinct_lot_counts_are_within_five_percent_and_ignore_duplicates(
    crowded, rows
):
    lots = defaultdict(list)
    for row in rows:
        if row.created_date and row.bbl is not None:
            for year in (row.created_date.year, None):
                lots[row.complaint_type, year].append(row.bbl)
    result = sketches.approx_distinct_lots(crowded).collect()
    assert {row[:2]: row[2:] for row in result} == {
        key: (len(values), pytest.approx(len(set(values)), rel=0.05))
        for key, values in lots.items()
    }
    doubled_df = sketches.approx_distinct_lots(crowded.union(crowded).repartition(5))
    assert_same_rows(
        doubled_df.withColumn("requests", (col("requests") / 2).cast("long")), result
    )


def test_busiest_cells_include_all_heavy_hitters_within_error_bound(crowded, rows):
    def snap_to_grid(coordinate):
        return (
            math.copysign(math.floor(abs(coordinate * 1000) + 0.5), coordinate) / 1000
        )

    counts = Counter(
        (snap_to_grid(row.latitude), snap_to_grid(row.longitude), row.complaint_type)
        for row in rows
        if None not in (row.latitude, row.longitude, row.complaint_type)
        and math.isfinite(row.latitude + row.longitude)
    )
    total = counts.total()
    result = {row[:3]: row for row in sketches.approx_busiest_cells(crowded).collect()}
    assert (
        result.keys()
        >= {key for key, count in counts.items() if count >= 0.001 * total}
        != set()
    )
    for key, row in result.items():
        assert counts[key] >= 0.0005 * total
        assert abs(row.requests - counts[key]) <= 0.0005 * total
        assert row.total_requests == total
