"""Boundary tests: values exactly at a limit, one microsecond past it, and ties resolved by the final tiebreaker."""

import random
from datetime import timedelta

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.tables import ts, create_df, request, write_tables
from wardlens.operators import bundles, lifecycle, timelines, versions
from wardlens.plans import maintenance, markets, service_levels
from wardlens.streaming import operations

ONE_MICROSECOND = timedelta(microseconds=1)
START = ts("2024-03-01 02:30")


@pytest.mark.parametrize(
    ("job", "hours"),
    [
        (service_levels.repeat_after_closure, 720),
        (markets.cross_sell_types, 168),
        (operations.stream_outage_episodes, 48),
    ],
)
def test_gaps_near_window_boundary_match_reference_sql(spark, tmp_path, job, hours):
    rng = random.Random(hours)

    def generate_timestamp(lot):
        offset = rng.randrange(7) * timedelta(hours=hours / 2)
        return (
            START
            + timedelta(minutes=90 * lot)
            + offset
            + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
        )

    rows = [
        request(
            rng.randrange(3),
            bbl=str(lot),
            complaint_type=rng.choice(["Elevator", "Elevator", "Damp"]),
            created_date=generate_timestamp(lot),
            closed_date=generate_timestamp(lot),
        )
        for lot in range(400)
        for _ in range(rng.randint(2, 9))
    ]
    data_dir = write_tables(tmp_path, service_requests=rows, request_history=rows)
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)


def test_repeat_requires_different_request_strictly_after_closure_within_window(spark):
    window_end = START + timedelta(hours=720)
    follow_ups = {
        "on the limit": [(2, window_end)],
        "past the limit": [(2, window_end + ONE_MICROSECOND)],
        "same instant": [(2, START)],
        "own versions first": [
            (1, START + ONE_MICROSECOND),
            (1, START + timedelta(days=1)),
            (2, START + timedelta(days=2)),
        ],
    }
    rows = [
        request(1, bbl=lot, created_date=START, closed_date=START) for lot in follow_ups
    ]
    rows += [
        request(key, bbl=lot, created_date=created)
        for lot, events in follow_ups.items()
        for key, created in events
    ]
    repeats_df = timelines.repeat_after_closure(create_df(spark, rows)).select(
        "bbl", "avg_hours_to_return"
    )
    assert_same_rows(repeats_df, zip(follow_ups, [720.0, None, None, 48.0]))


def test_closure_at_snapshot_time_meets_deadline_but_is_censored(spark):
    snapshot_time = ts("2025-04-01")
    requests_df = create_df(
        spark,
        [
            request(
                closed_date=snapshot_time + micros * ONE_MICROSECOND,
                due_date=snapshot_time,
            )
            for micros in (-1, 0, 1)
        ],
    )
    outcomes_df = lifecycle.deadline_outcomes(requests_df, ["borough"], snapshot_time)
    assert_same_rows(outcomes_df.select("on_time", "not_yet_due"), [(2, 1)])
    assert_same_rows(
        lifecycle.closure_survival(requests_df, snapshot_time).select(
            "at_risk", "closures"
        ),
        [(3, 1)],
    )


def test_upsert_breaks_ties_between_stored_versions_by_column_values(spark, tmp_path):
    tied_versions = [
        [
            {"status": "open", "complaint_type": "A"},
            {"status": "Pending", "complaint_type": "Z"},
            {"status": None},
        ],
        [
            {"complaint_type": "é", "borough": "A"},
            {"complaint_type": "z", "borough": "Z"},
        ],
        [{"borough": ""}, {"borough": None}],
    ]
    rows = [
        request(key, **values)
        for key, group in enumerate(tied_versions)
        for values in group
    ]
    merged_df = maintenance.upsert_requests(
        spark, write_tables(tmp_path, service_requests=rows)
    )
    assert_same_rows(
        merged_df.select("status", "complaint_type", "borough"),
        [("open", "A", "MANHATTAN"), (None, "é", "A"), (None, "Elevator", "")],
    )


def test_reconcile_does_not_flag_duplicates_or_nulls_as_changes(spark):
    history = [
        request(1),
        request(1),
        request(2),
        request(2, borough="X"),
        request(3),
        request(5, created_date=START),
    ]
    raw = [request(1), request(2), request(4)]
    result_df = versions.reconcile(
        create_df(spark, history), create_df(spark, raw), ["closed_date", "borough"]
    )
    assert_same_rows(
        result_df,
        [
            (1, 2, 1, "same"),
            (2, 2, 1, "changed"),
            (3, 1, 0, "history_only"),
            (4, 0, 1, "raw_only"),
        ],
    )


@pytest.mark.parametrize(
    ("baskets", "frequent"), [(10, ["four", "three"]), (200, ["four"]), (201, [])]
)
def test_bundle_requires_two_percent_support_and_three_baskets(
    spark, baskets, frequent
):
    lot_counts = {"Elevator": baskets, "two": 2, "three": 3, "four": 4}
    rows = [
        request(bbl=str(lot), complaint_type=kind)
        for kind, count in lot_counts.items()
        for lot in range(count)
    ]
    single_item_df = bundles.service_bundles(create_df(spark, rows), "elevator").filter(
        "type_2 IS NULL"
    )
    assert sorted(row.type_1 for row in single_item_df.collect()) == frequent


def test_dispatch_selects_nearest_site_in_range_with_lowest_id_tiebreak(
    spark, tmp_path
):
    site_specs = [(1, 40.801, 0.01), (3, 40.81, 1.0), (2, 40.81, None), (0, 40.82, 3.0)]
    sites = [
        {"site_id": n, "latitude": lat, "longitude": -73.95, "radius_miles": miles}
        for n, lat, miles in site_specs
    ]
    data_dir = write_tables(
        tmp_path,
        candidate_sites=sites,
        request_updates=[request(update_id=1, status="Open")],
    )
    assert_same_rows(
        operations.stream_site_dispatch(spark, data_dir).select("site_id"), [(2,)]
    )
