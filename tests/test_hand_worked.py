"""Test jobs on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.tables import ts, request, write_tables
from wardlens.plans import (
    checks,
    maintenance,
    maps,
    markets,
    reports,
    selections,
    service_levels,
    site_study,
    siting,
    trends,
)

# Along a meridian, on a sphere with a radius of 3958.7613 miles.
MILES_PER_DEGREE = 3958.7613 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(
        spark, write_tables(tmp_path / job.__name__, **tables)
    )


def make_dated_request(created, closed=None, **overrides):
    return request(
        created_date=created and ts(created),
        closed_date=closed and ts(closed),
        **overrides,
    )


def north(offset_miles, **overrides):
    return request(latitude=40.8 + offset_miles / MILES_PER_DEGREE, **overrides)


def site(site_id, offset_miles, radius_miles):
    return north(offset_miles, site_id=site_id, radius_miles=radius_miles)


YEAR_REQUESTS = [
    make_dated_request(
        "2024-01-01",
        "2024-01-02",
        created_at=ts("2024-01-01"),
        updated_at=ts("2024-01-01 01:30"),
    ),
    make_dated_request(
        "2024-07-31 23:59",
        "2024-08-01 00:01",
        latitude=40.8004,
        complaint_type="ELEVATOR",
    ),
    make_dated_request("2024-07-04", "2024-07-03", latitude=40.9, borough="manhattan"),
    make_dated_request("2024-07-05", latitude=math.nan),
    *[
        make_dated_request(
            "2024-12-31 23:59:59", borough=None, complaint_type="Elevator Door"
        )
    ]
    * 2,
    make_dated_request("2025-01-01"),
    make_dated_request(None),
    make_dated_request("2024-07-04", complaint_type="Damp"),
]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (reports.total_count, [(6,)]),
        (
            reports.share_by_borough,
            [("MANHATTAN", 3, 50.0), (None, 2, 33.33), ("manhattan", 1, 16.67)],
        ),
        (
            reports.share_by_month,
            [("July", 3, 50.0), ("December", 2, 33.33), ("January", 1, 16.67)],
        ),
        (reports.top_types, [("elevator", 4), ("elevator door", 2)]),
    ],
)
def test_annual_reports(run, job, expected):
    assert (
        list(map(tuple, run(job, service_requests=YEAR_REQUESTS).collect())) == expected
    )


def test_insight_summary(run):
    expected = (
        6,
        0.33,
        1.5,
        "MANHATTAN",
        50.0,
        "July",
        50.0,
        "Q3",
        50.0,
        40.8002,
        -73.95,
    )
    assert_same_rows(
        run(reports.insight_summary, service_requests=YEAR_REQUESTS), [expected]
    )


def test_geo_points(run):
    expected = [(40.8, -73.95), (40.8004, -73.95), (40.9, -73.95)]
    assert_same_rows(
        run(selections.geo_points, service_requests=YEAR_REQUESTS), expected
    )


def test_share_by_year(run):
    expected = [("2024", 6, 75.0), ("2025", 1, 12.5), (None, 1, 12.5)]
    assert_same_rows(
        run(reports.share_by_year, request_history=YEAR_REQUESTS), expected
    )


def test_column_profile(run):
    profile_df = run(checks.profile_columns, service_requests=YEAR_REQUESTS)
    assert profile_df.count() == 43
    assert_same_rows(
        profile_df.filter("position IN (1, 2, 3, 26, 39)"),
        [
            (1, "unique_key", "bigint", 0),
            (2, "created_date", "timestamp_ntz", 1),
            (3, "closed_date", "timestamp_ntz", 6),
            (26, "borough", "string", 2),
            (39, "latitude", "double", 0),
        ],
    )


def test_filter_between_includes_both_bounds(run):
    times = [
        "2024-01-01 09:42:30.999999",
        "2024-01-01 09:42:31",
        "2024-12-31 09:42:31",
        "2024-12-31 09:42:31.000001",
    ]
    requests = [
        make_dated_request(time, complaint_type="Damp") for time in [*times, None]
    ]
    filtered_df = run(selections.filter_between, service_requests=requests)
    assert_same_rows(
        filtered_df.select("created_date"),
        [(ts("2024-01-01 09:42:31"),), (ts("2024-12-31 09:42:31"),)],
    )


def test_site_radius_counts_and_distance_bands(run):
    history = [
        *[north(0)] * 2,
        north(-0.99, complaint_type="ELEVATOR"),
        north(0.3, created_date=None),
        north(0.6, created_date=ts("2011-12-31 23:59")),
        north(1.01),
        north(2.99, complaint_type=None),
        north(3.01, complaint_type="Damp"),
    ]
    tables = {"service_requests": [request()], "request_history": history}
    assert list(
        map(tuple, run(site_study.radius_counts_by_year, **tables).collect())
    ) == [
        ("2011", "Elevator", 1),
        ("2024", "ELEVATOR", 1),
        ("2024", "Elevator", 2),
        (None, "Elevator", 1),
    ]
    outer_radii = [0.25 * band for band in range(1, 13)]
    elevator_rows = zip(
        ["elevator"] * 12,
        outer_radii,
        [2, 1, 1, 1, 1] + [0] * 7,
        [2, 3, 4, 5] + [6] * 8,
    )
    null_type_rows = zip([None] * 12, outer_radii, [0] * 11 + [1], [0] * 11 + [1])
    assert_same_rows(
        run(site_study.distance_bands, **tables), [*elevator_rows, *null_type_rows]
    )


def test_status_periods(run):
    changes = [
        (1, "08:00", "Open"),
        (1, "08:00", "Open"),
        (2, "08:10", "OPEN"),
        (4, "08:20", "Pending"),
        (3, "08:20", "Closed"),
        (5, "08:30", None),
        (6, "08:40", "Open"),
        (7, "11:00", "open"),
        (8, None, "Closed"),
    ]
    updates = [
        request(
            update_id=update_id,
            updated_at=time and ts(f"2025-04-01 {time}"),
            status=status,
        )
        for update_id, time, status in changes
    ]
    ts_0800, ts_0820, ts_0830, ts_0840 = (
        ts(f"2025-04-01 08:{minute}") for minute in ("00", "20", "30", "40")
    )
    assert_same_rows(
        run(maintenance.request_status_periods, request_updates=updates),
        [
            (1, ts_0800, ts_0820, "open", 2),
            (1, ts_0820, ts_0830, "pending", 1),
            (1, ts_0830, ts_0840, None, 1),
            (1, ts_0840, None, "open", 2),
        ],
    )


def test_volume_rollup(run):
    history = [
        make_dated_request("2022-07-01", "2022-07-04", borough="bronx"),
        make_dated_request("2022-07-02", "2022-07-01", borough=None),
        *[make_dated_request("2022-09-30", "2022-10-06", borough="BRONX")] * 2,
        make_dated_request(None),
    ]
    totals = [
        ("city", None, 4, 1.0, 5.0),
        ("borough", "BRONX", 3, 0.75, 5.0),
        ("borough", None, 1, 0.25, None),
    ]
    assert_same_rows(
        run(trends.volume_rollup, request_history=history),
        [
            *[
                (period, *row)
                for period in ("all", "2022", "2022-Q3")
                for row in totals
            ],
            ("2022-07", "city", None, 2, 1.0, 3.0),
            ("2022-07", "borough", "BRONX", 1, 0.5, 3.0),
            ("2022-07", "borough", None, 1, 0.5, None),
            ("2022-09", "city", None, 2, 1.0, 6.0),
            ("2022-09", "borough", "BRONX", 2, 1.0, 6.0),
        ],
    )


def test_daily_backlog(run):
    history = [
        make_dated_request("2020-02-28", "2020-02-29"),
        make_dated_request("2020-02-28"),
        make_dated_request("2020-03-01", "2020-03-01", borough=None),
        make_dated_request("2020-03-01", "2020-04-01"),
        make_dated_request("2020-03-05", "2020-03-04"),
    ]
    days = [date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 1)]
    manhattan_rows = zip(["MANHATTAN"] * 3, days, [2, 0, 1], [0, 1, 0], [2, 1, 2])
    null_borough_rows = zip([None] * 3, days, [0, 0, 1], [0, 0, 1], [0, 0, 0])
    assert_same_rows(
        run(service_levels.daily_backlog, request_history=history),
        [*manhattan_rows, *null_borough_rows],
    )


def test_type_growth(run):
    history = [make_dated_request("2019-05-01")] * 2 + [
        make_dated_request("2021-05-01", complaint_type=complaint_type)
        for complaint_type in ("ELEVATOR", None, None)
    ]
    assert_same_rows(
        run(trends.type_growth_by_year, request_history=history),
        [
            ("elevator", 2019, 2, None, None, 1),
            ("elevator", 2020, 0, -2, -1.0, 1),
            ("elevator", 2021, 1, 1, None, 2),
            (None, 2019, 0, None, None, 2),
            (None, 2020, 0, 0, None, 1),
            (None, 2021, 2, 2, None, 1),
        ],
    )


def test_site_overlap(run):
    sites = [site(1, 0, None), site(2, 1.5, 1.0), site(3, 9, 1.0)]
    history = [
        north(-0.5),
        north(0.7),
        north(0.7),
        north(2.2),
        north(9),
        north(0.7, complaint_type="Damp"),
    ]
    assert_same_rows(
        run(siting.site_overlap, candidate_sites=sites, request_history=history),
        [(1, 2, 2, 0.5)],
    )


def test_coverage_gaps(run):
    requests = [north(miles, incident_zip="00501") for miles in (0.1, 1.2, 5, 5)] + [
        request(latitude=None)
    ]
    gaps_df = run(
        siting.coverage_gaps,
        candidate_sites=[site(1, 0, None), site(2, 0, 0.5)],
        service_requests=requests,
    )
    assert_same_rows(gaps_df, [("00501", 4, 0, 1, 3, 0.75), (None, 1, 1, 0, 0, None)])


def test_hotspot_regions_connect_diagonally_but_not_through_sparse_cells(run):
    cells = {
        (40.8, -73.95): 3,
        (40.801, -73.951): 3,
        (40.802, -73.951): 1,
        (40.803, -73.951): 5,
    }
    history = [
        request(latitude=lat, longitude=lon)
        for (lat, lon), count in cells.items()
        for _ in range(count)
    ]
    assert_same_rows(
        run(maps.hotspot_regions, request_history=history),
        [
            (40.8, -73.95, 2, 6, 40.8005, -73.9505),
            (40.803, -73.951, 1, 5, 40.803, -73.951),
        ],
    )


def test_hotspot_drift(run):
    lats_by_year = {2015: [40.8, 40.9], 2016: [40.8], 2019: [40.8, 40.9, 40.9]}
    history = [
        make_dated_request(f"{year}-06-01", latitude=lat)
        for year, lats in lats_by_year.items()
        for lat in lats
    ]
    assert_same_rows(
        run(maps.hotspot_drift, request_history=history),
        [
            ("MANHATTAN", 2015, 40.8, -73.95, 1, None),
            ("MANHATTAN", 2016, 40.8, -73.95, 1, 0.0),
            ("MANHATTAN", 2019, 40.9, -73.95, 2, MILES_PER_DEGREE / 10),
        ],
    )


def test_closing_time_percentiles(run):
    start = ts("2020-01-01")
    history = [
        request(created_date=start, closed_date=start + timedelta(days))
        for days in [-1, *range(1, 10), 105]
    ]
    assert_same_rows(
        run(
            service_levels.closing_time_percentiles,
            request_history=[*history, request()],
        ),
        [("MANHATTAN", "elevator", 10, 15.0, 5, 9, 105, 105)],
    )


def test_top_lots(run):
    lot_addresses = [
        ("9", "2 Elm St"),
        ("9", "1 Elm St"),
        ("10", None),
        ("2", None),
        (None, "1 Elm St"),
    ]
    requests = [
        request(bbl=lot, incident_address=address) for lot, address in lot_addresses
    ]
    requests.append(request(bbl="9", borough="bronx"))
    assert_same_rows(
        run(markets.top_lots_by_borough, service_requests=requests),
        [
            ("MANHATTAN", 1, "9", "1 Elm St", 2, 0.5),
            ("MANHATTAN", 2, "10", None, 1, 0.75),
            ("MANHATTAN", 3, "2", None, 1, 1.0),
            ("BRONX", 1, "9", None, 1, 1.0),
        ],
    )


def test_seasonal_decomposition_with_july_peak(run):
    months = [f"{year}-{month:02d}" for year in (2020, 2021) for month in range(1, 13)]
    history = [
        make_dated_request(f"{month}-15")
        for month in months
        for _ in range(13 if month.endswith("07") else 1)
    ]
    trend = [None] * 6 + [2.0] * 12 + [None] * 6
    expected = [
        (
            "elevator",
            month,
            *((13, level, 6.5) if month.endswith("07") else (1, level, 0.5)),
            2.0,
        )
        for month, level in zip(months, trend)
    ]
    assert_same_rows(
        run(trends.seasonal_decomposition, request_history=history), expected
    )


def test_as_of_report_handles_borough_change_stale_update_and_type_correction(run):
    def make_update(update_id, key, received, updated, **overrides):
        return request(
            key,
            update_id=update_id,
            received_at=ts(received),
            updated_at=ts(updated),
            **overrides,
        )

    updates = [
        make_update(
            1,
            1,
            "2025-04-02 09:00",
            "2025-04-02",
            borough=None,
            closed_date=ts("2024-06-14"),
        ),
        make_update(2, 1, "2025-04-04", "2025-04-01"),
        *[make_update(3, 2, "2025-04-04 23:59", "2025-04-03", complaint_type="Damp")]
        * 2,
    ]
    days = [date(2025, 4, day) for day in (1, 2, 3, 4)]
    manhattan_rows = zip(
        days,
        ["MANHATTAN"] * 4,
        [2, 1, 1, 0],
        [None, 0, 0, 0],
        [None, 1, 0, 1],
        [None] * 4,
    )
    null_borough_rows = zip(
        days,
        [None] * 4,
        [0, 1, 1, 1],
        [None, 1, 0, 0],
        [None, 0, 0, 0],
        [None, 4.0, 4.0, 4.0],
    )
    report_df = run(
        maintenance.report_as_of_each_day,
        service_requests=[request(1), request(2)],
        request_updates=updates,
    )
    assert_same_rows(report_df, [*manhattan_rows, *null_borough_rows])
