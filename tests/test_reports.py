"""Test reports on small inputs against hand-calculated results."""

import pytest

from tests.compare import assert_same_rows
from tests.tables import ts, create_df, request
from wardlens.operators import cleaning, lifecycle, quality, reports, trends

LIFETIMES = [
    ("2024-01-01 23:59", "2024-01-02 00:01"),
    ("2024-01-01 00:00", "2024-01-01 23:59:59"),
    ("2024-02-28 12:00", "2024-03-01 00:00"),
    ("2024-06-10 08:00", "2024-06-08 08:00"),
    ("2024-06-10 08:00", "2024-06-10 07:00"),
    ("2024-12-31 12:00", "2025-01-03 12:00"),
    ("2024-07-04 10:00", None),
]


@pytest.fixture
def clean(spark):
    rows = [
        request(created_date=ts(created), closed_date=closed and ts(closed))
        for created, closed in LIFETIMES
    ]
    return cleaning.clean_requests(create_df(spark, rows), "elevator", 2024)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_avg_days_includes_negative_durations(clean):
    assert collect_tuples(reports.avg_days_to_close(clean)) == [(0.67,)]


def test_avg_hours_keeps_fractions_and_ignores_nulls(spark):
    update_times = [ts("2024-01-01 01:30"), ts("2024-01-01 00:15"), None]
    rows = [
        request(created_at=ts("2024-01-01"), updated_at=updated)
        for updated in update_times
    ]
    assert collect_tuples(reports.avg_hours_to_update(create_df(spark, rows))) == [
        (0.88,)
    ]


def test_quality_report_counts_request_under_every_failed_rule(clean):
    assert_same_rows(
        quality.quality_report(clean),
        [
            ("missing_created", 0, 7),
            ("missing_closed", 1, 7),
            ("closed_before_created", 2, 7),
            ("negative_days", 1, 7),
        ],
    )


def test_shares_are_sorted_descending(clean):
    expected = [("Q1", 3, 42.86), ("Q2", 2, 28.57), ("Q3", 1, 14.29), ("Q4", 1, 14.29)]
    assert collect_tuples(reports.share_by_quarter(clean)) == expected


def test_top_zip_shares_are_relative_to_all_requests(spark):
    rows = [
        request(incident_zip=code) for code in (None, None, "00501", "00501", "10001")
    ]
    assert collect_tuples(reports.share_by_zip(create_df(spark, rows), k=2)) == [
        ("00501", 2, 40.0, 1),
        (None, 2, 40.0, 2),
    ]


def test_preview_sorts_closed_requests_newest_first(clean):
    assert [
        row.closed_in_days for row in reports.preview_closed(clean, 3).collect()
    ] == [3, 0, -2]


def test_survival_curve_keeps_open_request_in_risk_set(clean):
    curve = lifecycle.closure_survival(clean, ts("2025-04-01")).drop("borough")
    assert_same_rows(
        curve, [(0, 5, 1, 0.8), (1, 4, 1, 0.6), (2, 3, 1, 0.4), (3, 2, 1, 0.2)]
    )


@pytest.mark.parametrize(("count", "spikes"), [(4, []), (5, [(5, 1.0, 1.0)])])
def test_spike_threshold_is_exclusive(spark, count, spikes):
    days = [*range(1, 29, 2)] * 2 + [29] * count
    rows = [request(created_date=ts(f"2024-01-{day:02d}")) for day in days]
    assert_same_rows(
        trends.daily_spikes(create_df(spark, rows)).drop("complaint_type", "day"),
        spikes,
    )
