"""Test models against simple baselines on the holdout year, and optimisers against brute force."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, connect_duckdb
from tests.geometry import best_kmeans_cost, pairwise_distances_miles
from tests.tables import ts, create_df, read_rows, request, write_tables
from wardlens.models import (
    forecast,
    labels,
    lot_risk,
    median_hub,
    segments,
    territories,
)
from wardlens.plans import markets, predictions, siting, trends
from wardlens.plans.shared_sql import DAYS_TO_CLOSE, NORMALIZED_HISTORY, IS_ELEVATOR
from wardlens.settings import CityMap
from wardlens.sources import inputs

GEOCODED_REQUESTS_SQL = f"{NORMALIZED_HISTORY} WHERE {IS_ELEVATOR} AND latitude BETWEEN 40 AND 41.5 AND longitude BETWEEN -75 AND -73"
MILES_PER_DEGREE_LAT_LON = np.array([69.0, 52.3])


@pytest.fixture(params=["sf0.01", "sf0.1"])
def archive_dir(request, data_root):
    return str(data_root / request.param)


def query(data_dir, sql):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).df()


def roc_auc(scores, outcomes):
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def min_mean_distance(points):
    """Return the lowest mean distance to a hub, trying every input point and a Weiszfeld estimate as the hub."""
    points, weights = np.unique(points, axis=0, return_counts=True)
    hub = np.average(points, axis=0, weights=weights)
    for _ in range(3000):
        hub = np.average(
            points,
            axis=0,
            weights=weights / (pairwise_distances_miles([hub], points)[0] + 1e-12),
        )
    return (
        pairwise_distances_miles([hub, *points], points) @ weights
    ).min() / weights.sum()


def assert_hubs_are_medians(hubs, demand):
    assert sorted(hub.borough for hub in hubs) == sorted(demand.borough.unique())
    for hub in hubs:
        points = demand[demand.borough == hub.borough][
            ["latitude", "longitude"]
        ].to_numpy()
        assert hub.requests == len(points)
        assert hub.avg_miles == pytest.approx(
            pairwise_distances_miles([(hub.hub_lat, hub.hub_lon)], points).mean()
        )
        assert hub.avg_miles <= 1.001 * min_mean_distance(points)


def test_median_hubs(spark, data_dir):
    demand = query(data_dir, f"FROM {GEOCODED_REQUESTS_SQL} AND borough IS NOT NULL")
    assert_hubs_are_medians(
        siting.hub_median_location(spark, data_dir).collect(), demand
    )


def test_median_hubs_of_degenerate_boroughs(spark):
    rng = np.random.default_rng(2)
    boroughs = {
        "one place": [(40.1, -73.3)] * 3,
        "close race": [(40.7, -74.0)] * 501 + [(40.9, -73.8)] * 500,
        "one street": [(40.5 + step**3, -74.0) for step in np.linspace(0, 0.9, 41)],
        "two villages": [
            *rng.normal((40.6, -74.2), 1e-4, (203, 2)),
            *[(41.2, -73.2)] * 200,
        ],
        "busy but not central": [(40.8, -73.9)] * 17
        + [(40.9, -73.95)] * 10
        + [(40.9, -73.85)] * 10,
        "mean on a request": [(40.5, -74.0)] * 3 + [(40.625, -74.0), (41.0, -74.0)],
    }
    rows = [
        request(borough=name, latitude=lat, longitude=lon)
        for name, points in boroughs.items()
        for lat, lon in points
    ]
    assert_hubs_are_medians(
        median_hub.find_median_hubs(create_df(spark, rows), CityMap()).collect(),
        pd.DataFrame(rows),
    )


@pytest.fixture(scope="module")
def sprawling_dir(tmp_path_factory):
    """Write a synthetic city: 1,100 ZIP codes in 6 segments, 301 types, and 5,500 locations in 11 districts."""
    rng = np.random.default_rng(3)
    districts = rng.uniform((40.2, -74.8), (41.3, -73.2), (11, 2))
    rows = []
    for zip_code in range(1100):
        segment = rng.choice(6, p=[0.5, 0.2, 0.15, 0.1, 0.04, 0.01])
        types = [
            f"type {type_id}"
            for type_id in [*[segment] * (6 + 3 * segment), *rng.integers(0, 300, 10)]
        ]
        points = rng.normal(
            districts[int(rng.triangular(0, 0, 11))], 0.02, (5 + len(types), 2)
        )
        for type_name, (lat, lon) in zip(["Elevator"] * 5 + types, points):
            rows.append(
                request(
                    incident_zip=f"{zip_code:05d}",
                    complaint_type=type_name,
                    latitude=lat,
                    longitude=lon,
                )
            )
    return write_tables(tmp_path_factory.mktemp("sprawling"), request_history=rows)


@pytest.mark.parametrize(
    "data_dir", ["city_dir", "awkward_dir", "sprawling_dir"], indirect=True
)
def test_repair_hubs_are_near_optimal_kmeans_centroids(spark, data_dir):
    points = (
        query(
            data_dir, f"SELECT latitude, longitude FROM {GEOCODED_REQUESTS_SQL}"
        ).to_numpy()
        * MILES_PER_DEGREE_LAT_LON
    )
    hubs = (
        siting.place_repair_hubs(spark, data_dir)
        .orderBy("hub_lat", "hub_lon")
        .toPandas()
    )
    centroids = hubs[["hub_lat", "hub_lon"]].to_numpy() * MILES_PER_DEGREE_LAT_LON
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(hubs.hub) == list(range(1, 9))
    for hub in hubs.itertuples():
        in_cluster = distances.argmin(axis=1) == hub.Index
        assert (hub.requests, hub.avg_miles) == (
            in_cluster.sum(),
            pytest.approx(distances[in_cluster, hub.Index].mean()),
        )
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[hub.Index])
            <= 0.02
        )
    assert (distances.min(axis=1) ** 2).sum() <= 1.25 * best_kmeans_cost(points, 8)


def test_one_hub_per_location_when_fewer_locations_than_hubs(spark):
    rows = [request(latitude=40.7)] * 3 + [
        request(latitude=40.1),
        request(latitude=0.0),
    ]
    hubs = territories.place_hubs(create_df(spark, rows), CityMap())
    assert list(map(tuple, hubs.collect())) == [
        (1, 40.1, -73.95, 1, 0.0),
        (2, 40.7, -73.95, 3, 0.0),
    ]


@pytest.mark.parametrize(
    "data_dir", ["city_dir", "awkward_dir", "sprawling_dir"], indirect=True
)
def test_segments_converge_to_near_optimal_clusters(spark, data_dir):
    history = query(
        data_dir, f"SELECT incident_zip, complaint_type FROM {NORMALIZED_HISTORY}"
    ).dropna()
    counts = pd.crosstab(history.incident_zip, history.complaint_type)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        markets.zip_demand_segments(spark, data_dir)
        .toPandas()
        .set_index("incident_zip")
        .sort_index()
    )
    assert result.requests.to_dict() == counts.sum(axis=1).to_dict()
    assert list(result.segment.unique()) == [1, 2, 3, 4]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None]
        - profiles.groupby(result.segment).mean().to_numpy(),
        axis=2,
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[range(len(result)), result.segment - 1], abs=1e-7
    )
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=0.005)
    assert (result.distance**2).sum() <= 1.25 * best_kmeans_cost(profiles.to_numpy(), 4)


def test_equal_profiles_share_a_segment(spark):
    types_by_zip = {
        "3": "ab" * 10,
        "1": "c" * 20,
        "2": "ab" * 30,
        "too small": "d" * 19,
    }
    rows = [
        request(incident_zip=code, complaint_type=name)
        for code, types in types_by_zip.items()
        for name in types
    ]
    assert_same_rows(
        segments.build_demand_segments(create_df(spark, rows)),
        [("1", 20, 1, 0.0), ("2", 60, 2, 0.0), ("3", 20, 2, 0.0)],
    )


def test_predicted_days_beat_per_type_median_baseline(spark, archive_dir):
    history = query(
        archive_dir,
        f"""SELECT complaint_type, year(created_date) < 2023 AS known, {DAYS_TO_CLOSE} AS days
        FROM {NORMALIZED_HISTORY} WHERE closed_date >= created_date AND days <= 365""",
    )
    train = history[history.known]
    holdout = history[~history.known]
    baseline = holdout.complaint_type.map(
        train.groupby("complaint_type").days.median()
    ).fillna(train.days.median())
    result = predictions.predict_days_to_close(spark, archive_dir).toPandas()
    assert sorted(result.actual_days) == sorted(holdout.days)
    assert result.predicted_days.between(0, 365).all()
    assert (result.predicted_days - result.actual_days).abs().mean() < (
        baseline - holdout.days
    ).abs().mean()


def test_lot_scores_meet_baseline_auc_and_are_calibrated(spark, archive_dir):
    lots = query(
        archive_dir,
        f"""SELECT bbl, count(*) FILTER ({IS_ELEVATOR} AND year(created_date) < 2023) AS past_requests,
            count(*) FILTER ({IS_ELEVATOR} AND year(created_date) = 2023) > 0 AS had_request,
            count(*) FILTER ({IS_ELEVATOR} AND year(created_date) = 2022) > 0 AS had_one_before
        FROM request_history WHERE bbl IS NOT NULL GROUP BY 1 HAVING min(year(created_date)) < 2023""",
    )
    result = predictions.predict_lot_complaints(spark, archive_dir).toPandas()
    assert_same_rows(result.iloc[:, :3].to_numpy(), lots.iloc[:, :3].to_numpy())
    assert result.probability.between(0, 1).all()
    assert roc_auc(result.probability, result.had_request) >= roc_auc(
        lots.past_requests, lots.had_request
    )
    assert 0.5 <= result.probability.mean() / lots.had_one_before.mean() <= 2


def test_forecast_beats_seasonal_naive_baseline(spark, archive_dir):
    monthly_counts = query(
        archive_dir,
        f"""SELECT complaint_type, printf('2023-%02d', number) AS month,
            count(*) FILTER (year(created_date) = 2023 AND month(created_date) = number) AS actual,
            count(*) FILTER (year(created_date) = 2022 AND month(created_date) = number) AS last_year
        FROM {NORMALIZED_HISTORY}, range(1, 13) numbers(number) WHERE complaint_type IS NOT NULL
        GROUP BY 1, 2 HAVING bool_or(year(created_date) = 2022)""",
    )
    result = predictions.forecast_monthly_demand(spark, archive_dir).toPandas()
    assert_same_rows(
        result.iloc[:, :3].to_numpy(), monthly_counts.iloc[:, :3].to_numpy()
    )
    assert (result.forecast_requests >= 0).all()
    error = (result.forecast_requests - result.actual_requests).abs().sum()
    assert (
        error <= 0.85 * (monthly_counts.last_year - monthly_counts.actual).abs().sum()
    )


def test_forecast_follows_trend_and_handles_short_histories(spark):
    def make_requests(type_name, year, month, count):
        return [
            request(complaint_type=type_name, created_date=ts(f"{year}-{month:02d}-15"))
        ] * count

    rows = (
        make_requests("once", 2022, 12, 1)
        + make_requests("gone", 2021, 12, 50)
        + make_requests("future", 2023, 1, 5)
    )
    rows += make_requests("launched", 2015, 1, 1)
    for month in range(1, 13):
        rows += make_requests("launched", 2022, month, 100 if month > 9 else 0)
        for year in range(2017, 2023):
            rows += make_requests(
                "growing", year, month, round(100 * 1.2 ** (year - 2023))
            )
            rows += make_requests("collapsed", year, month, 100 if year < 2022 else 1)
    totals = dict(
        forecast.forecast_year(create_df(spark, rows), 2023)
        .groupBy("complaint_type")
        .sum("forecast_requests")
        .collect()
    )
    assert totals == pytest.approx(
        {"once": 1, "launched": 1200, "growing": 1200, "collapsed": 12}, rel=0.05
    )


def test_forecast_uses_oldest_year_and_ignores_outlier_date(spark):
    def forecast_july(extra_dates):
        dates = [
            ts(f"{year}-{month:02d}-15")
            for year in range(2010, 2023)
            for month in range(1, 13)
        ] + extra_dates
        forecast_df = forecast.forecast_year(
            create_df(spark, [request(created_date=day) for day in dates]), 2023
        )
        return forecast_df.where("month = '2023-07'").first().forecast_requests

    baseline = forecast_july([])
    assert forecast_july([ts("2010-07-15")] * 40) != pytest.approx(baseline, rel=0.01)
    assert forecast_july([ts("1901-07-15")]) == pytest.approx(baseline)


@pytest.mark.parametrize(
    ("years_of_b", "expected"), [([2020], "a"), ([2022], "a"), ([2020, 2022], "b")]
)
def test_recent_type_is_predicted_only_if_confirmed_in_later_year(
    spark, tmp_path, years_of_b, expected
):
    def make_requests(type_name, year, count):
        return [
            request(
                complaint_type=type_name,
                created_date=ts(f"{year}-05-06"),
                descriptor="d",
                agency="x",
            )
        ] * count

    rows = (
        make_requests("a", 2015, 1000)
        + [row for year in years_of_b for row in make_requests("b", year, 4)]
        + make_requests("a", 2023, 1000)
    )
    result = predictions.infer_complaint_type(
        spark, write_tables(tmp_path, request_history=rows)
    )
    assert_same_rows(result.groupBy("predicted_type").count(), [(expected, 1000)])


def test_inferred_types_beat_per_descriptor_mode_baseline(spark, archive_dir):
    baseline = query(
        archive_dir,
        """WITH labelled AS (
            SELECT unique_key, descriptor, nullif(nullif(lower(trim(complaint_type, ' ')), ''), 'n/a') AS known_type,
                coalesce(known_type IS NOT NULL AND year(created_date) < 2023, false) AS teaches
            FROM request_history
        ), guesses AS (
            SELECT descriptor, known_type AS guess FROM labelled WHERE teaches GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY descriptor ORDER BY count(*) DESC, known_type) = 1
        )
        SELECT unique_key, known_type, guess
        FROM labelled LEFT JOIN guesses ON labelled.descriptor IS NOT DISTINCT FROM guesses.descriptor
        WHERE NOT teaches""",
    )
    result = predictions.infer_complaint_type(spark, archive_dir).toPandas()
    assert_same_rows(result.iloc[:, :2].to_numpy(), baseline.iloc[:, :2].to_numpy())
    assert result.predicted_type.notna().all()
    assert (result.predicted_type == result.known_type).sum() > (
        baseline.guess == baseline.known_type
    ).sum()


def test_unseen_and_missing_values_still_get_predictions(spark, tmp_path):
    train_row = request(
        1,
        created_date=ts("2020-01-01"),
        closed_date=ts("2020-01-05"),
        descriptor="Stuck",
        agency="LSO",
    )
    unseen_row = request(
        2,
        created_date=ts("2023-01-01"),
        closed_date=ts("2023-01-02"),
        complaint_type=" N/A",
        borough=None,
    )
    data_dir = write_tables(
        tmp_path,
        request_history=[train_row, unseen_row, unseen_row | {"complaint_type": None}],
    )
    assert_same_rows(
        predictions.predict_days_to_close(spark, data_dir),
        [(2, ts("2023-01-01"), 1, 4.0)] * 2,
    )
    assert_same_rows(
        predictions.infer_complaint_type(spark, data_dir), [(2, None, "elevator")] * 2
    )


def test_lots_are_still_ranked_after_a_year_without_complaints(spark):
    rows = [
        request(bbl=str(lot), created_date=ts("2020-01-01"))
        for lot in range(20)
        for _ in range(lot)
    ]
    scored_df = lot_risk.score_lots(create_df(spark, rows), "elevator", 2023)
    scores = [row.probability for row in scored_df.orderBy("past_requests").collect()]
    assert scores == sorted(set(scores))
    assert 0 < scores[0] < scores[-1] < 0.05


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predictions.predict_lot_complaints, "had_request"),
        (predictions.forecast_monthly_demand, "actual_requests"),
    ],
)
def test_no_data_leakage_from_holdout_year(spark, awkward_dir, tmp_path, job, outcome):
    dated_rows = [
        row for row in read_rows(awkward_dir, inputs.HISTORY) if row["created_date"]
    ]
    train_dir = write_tables(
        tmp_path,
        request_history=[row for row in dated_rows if row["created_date"].year < 2023],
    )
    assert_same_rows(
        job(spark, awkward_dir).drop(outcome),
        job(spark, train_dir).drop(outcome).collect(),
    )


def test_labels_are_linked_only_when_renamed_or_respelled(spark):
    def make_requests(label, years, descriptor, per_month=2):
        dates = [
            ts(f"{year}-{month:02d}-15") for year in years for month in range(1, 13)
        ]
        return [
            request(complaint_type=label, created_date=day, descriptor=descriptor)
            for day in dates
        ] * per_month

    all_years = range(2010, 2019)
    # The misspelling is intentional, synthetic test data.
    rows = [
        *make_requests("Heating", range(2010, 2013), "Cold"),
        *make_requests("No Heat", range(2013, 2016), "Cold"),
        *make_requests("HEAT/HOT WATER", range(2016, 2019), "Cold"),
        *make_requests("Kiosk", range(2010, 2013), "Line Dead"),
        *make_requests("Scooter", range(2013, 2019), "Path Blocked"),
        *[
            request(
                complaint_type="Burst A",
                created_date=ts("2014-05-01"),
                descriptor="Other",
            )
        ]
        * 50,
        *[
            request(
                complaint_type="Burst B",
                created_date=ts("2014-06-01"),
                descriptor="Other",
            )
        ]
        * 50,
        *make_requests("Elevator", all_years, "Stuck"),
        *make_requests("Elevator Door", all_years, "Stuck"),
        *make_requests("Café & Bar", all_years, "Loud"),
        *make_requests(" cafe and bar", all_years, "Loud", 1),
        *[
            request(complaint_type=label, created_date=None)
            for label in ("Elevtor", "N/A", "", None)
        ],
    ]
    result = labels.service_trends(create_df(spark, rows)).toPandas()
    assert {
        row.complaint_type: (row.service, row.link) for row in result.itertuples()
    } == {
        "Heating": ("heat/hot water", "renamed"),
        "No Heat": ("heat/hot water", "renamed"),
        "HEAT/HOT WATER": ("heat/hot water", "same"),
        "Kiosk": ("kiosk", "same"),
        "Scooter": ("scooter", "same"),
        "Burst A": ("burst a", "same"),
        "Burst B": ("burst b", "same"),
        "Elevator": ("elevator", "same"),
        "Elevtor": ("elevator", "respelled"),
        "Elevator Door": ("elevator door", "same"),
        "Café & Bar": ("café & bar", "same"),
        " cafe and bar": ("café & bar", "respelled"),
        **dict.fromkeys(("N/A", "", None), (None, "missing")),
    }
    assert result.requests.sum() == len(rows)
    heat_rows = result[result.service == "heat/hot water"]
    assert dict(zip(heat_rows.year, heat_rows.service_requests)) == dict.fromkeys(
        all_years, 24
    )


def test_typos_match_at_any_length_and_short_labels_require_same_descriptor(spark):
    # The misspellings are intentional, synthetic test data.
    long_label = "Complaint about " + "a very noisy neighbour and " * 5 + "the rest"
    label_counts = [
        ("Rodent", "Rat", 500),
        ("Rodnt", "Rat", 2),
        ("Noise", "Party", 500),
        ("Noize", "Party", 2),
        ("Mold", "Damp", 500),
        ("Cold", "No Heat", 2),
        (long_label, "Loud", 500),
        (long_label[:-1], None, 2),
    ]
    rows = [
        request(complaint_type=label, descriptor=desc)
        for label, desc, count in label_counts
        for _ in range(count)
    ]
    services = [
        "rodent",
        "rodent",
        "noise",
        "noise",
        "mold",
        "cold",
        long_label.lower(),
        long_label.lower(),
    ]
    result = labels.service_trends(create_df(spark, rows)).select(
        "complaint_type", "service"
    )
    assert_same_rows(result, zip([label for label, *_ in label_counts], services))


def test_archive_has_two_renamed_types(spark, archive_dir):
    renamed_df = trends.harmonize_type_labels(spark, archive_dir).where(
        "link = 'renamed'"
    )
    result = renamed_df.selectExpr("lower(trim(complaint_type))", "service").distinct()
    assert_same_rows(
        result, [("cold flat", "cold flat/cold taps"), ("lamp out", "street lamp out")]
    )
