"""Test column expressions on edge cases where results tend to differ across engines and time zones."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests.tables import ts
from wardlens.functions import geo, numbers, text, times
from wardlens.literals import create_arrow_df


def evaluate(spark, schema, rows, expression):
    df = create_arrow_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [value for (value,) in df.select(expression).collect()]


def test_halves_round_away_from_zero(spark):
    values = [0.5, -0.5, 1.5, 2.5, 0.49999999999999994, 2.0**52 + 1, 1e300, None]
    rounded = evaluate(spark, "x double", values, numbers.round_half_away(col("x")))
    assert rounded == [1, -1, 2, 3, 0, 2.0**52 + 1, 1e300, None]


def test_rounded_ratio_rounds_exact_halves_without_floating_point_error(spark):
    pairs = [(201, 200), (-201, 200), (2, 3), (1, 0)]
    assert evaluate(
        spark, "a long, b long", pairs, numbers.rounded_ratio("a", "b")
    ) == [1.01, -1.01, 0.67, None]


def test_is_finite_is_false_for_nan_infinity_and_null(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "x double", values, numbers.is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_days_between_counts_calendar_days(spark):
    intervals = [
        (ts("2024-01-01 23:59"), ts("2024-01-02 00:01")),
        (ts("2024-01-01 00:00"), ts("2024-01-01 23:59:59")),
        (ts("2024-02-28 12:00"), ts("2024-03-01 00:00")),
        (ts("2024-06-10 08:00"), ts("2024-06-08 08:00")),
        (ts("2024-06-10 08:00"), ts("2024-06-10 07:00")),
        (ts("2024-07-04 10:00"), None),
    ]
    days = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        intervals,
        times.days_between("a", "b"),
    )
    assert days == [1, 0, 2, -2, 0, None]


def test_hours_between_ignores_dst_in_session_time_zone(spark):
    intervals = [
        (ts("2024-03-10 01:30"), ts("2024-03-10 02:30")),
        (ts("2024-11-03 00:30"), ts("2024-11-03 02:30")),
        (ts("2024-01-01 00:00:00.000036"), ts("2024-01-01")),
    ]
    assert evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        intervals,
        times.hours_between("a", "b"),
    ) == [1, 2, -1e-8]


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    timestamps = [
        ts("1969-12-31 22:00"),
        ts("1969-12-31 23:59:59.999999"),
        ts("1970-01-01"),
        ts("1970-01-01 01:00"),
    ]
    first, *others = evaluate(
        spark, "t timestamp_ntz", timestamps, times.time_bucket("t", 1)
    )
    assert others == [first + 1, first + 2, first + 3]


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (
            [":created_at", ":@region__12", " Borough ", "311_type"],
            ["created_at", "region_12", "borough", "type"],
        ),
        (["123", "", "Created Date", "Área"], ["col", "col_2", "created date", "rea"]),
        (["id", ":id", "id_2", "ID"], ["id", "id_2", "id_2_2", "id_3"]),
    ],
)
def test_normalise_names(names, expected):
    assert text.normalise_names(names) == expected


@given(st.lists(st.text()))
def test_normalise_names_returns_unique_names_and_is_idempotent(names):
    normalised = text.normalise_names(names)
    assert len(set(normalised)) == len(names)
    assert text.normalise_names(normalised) == normalised


def test_header_normalisation_in_spark_matches_python(spark):
    rng = random.Random(1)
    headers = [
        [
            "".join(rng.choices("aA_2: \t\n É", k=rng.randrange(5)))
            for _ in range(rng.randrange(12))
        ]
        for _ in range(400)
    ]
    expr = text.deduplicate_names(transform("header", text.tidy_name))
    assert evaluate(spark, "header array<string>", headers, expr) == [
        text.normalise_names(header) for header in headers
    ]


def test_matching_ignores_case_and_has_no_wildcards(spark):
    labels = [
        "Elevator",
        "ELEVATOR",
        "Elevator Door",
        "Elevator ",
        "Escalator",
        "50% off",
        None,
    ]

    def filter_labels(condition):
        return [
            label
            for label, is_match in zip(
                labels, evaluate(spark, "x string", labels, condition)
            )
            if is_match
        ]

    assert filter_labels(text.equals_any("x", ["elevator"])) == labels[:2]
    assert filter_labels(text.contains_text("x", "ELEVATOR")) == labels[:4]
    assert filter_labels(text.contains_text("x", "%")) == ["50% off"]


def test_rounding_modes_differ_at_cell_boundaries(spark):
    coordinates = [40.8225, -73.9405, 40.7715]
    assert evaluate(spark, "x double", coordinates, geo.cell_centre("x")) == [
        40.823,
        -73.941,
        40.772,
    ]
    assert evaluate(
        spark, "x double", coordinates, geo.cell_centre("x", rounding="half_even")
    ) == [40.822, -73.94, 40.772]


def test_distance_miles(spark):
    points = [
        (40.0, -74.0),
        (41.0, -74.0),
        (40.0144, -74.0),
        (-40.0, 106.0),
        (None, -74.0),
    ]
    miles = evaluate(
        spark,
        "lat double, lon double",
        points,
        geo.distance_miles("lat", "lon", 40.0, -74.0),
    )
    assert miles == pytest.approx(
        [0, 69.093419, 0.994945, math.pi * geo.EARTH_RADIUS_MILES, None]
    )
