"""Test the outputs and failure modes of the loading and site-study jobs."""

import csv
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.tables import append_parquet_file, ts, create_df, request, write_tables
from wardlens import MissingColumnsError, NotEnoughDataError, StageError, Study
from wardlens.literals import create_arrow_df
from wardlens.operators import cleaning, nearby, quality, reports
from wardlens.plans import end_to_end, exports, loading, selections, site_study


def test_null_created_dates_sort_first(spark, awkward_dir):
    timestamps = [
        row.created_date
        for row in selections.newest_first(spark, awkward_dir).collect()
    ]
    assert timestamps == [None] * timestamps.count(None) + sorted(
        filter(None, timestamps), reverse=True
    )


def test_error_lists_missing_columns(spark, awkward_dir):
    with pytest.raises(MissingColumnsError, match="floor, ward"):
        loading.extract_requests(
            spark, awkward_dir, fields=["unique_key", "floor", "ward"]
        )
    with pytest.raises(MissingColumnsError, match="updated_at"):
        reports.avg_hours_to_update(create_df(spark, []).drop("updated_at"))


def test_cleaning_normalises_column_names(spark):
    rows = [
        ("Damp Wall", ts("2021-01-01 23:59"), ts("2021-01-02 00:01"), "x"),
        ("Damp", ts("2022-01-01"), None, "y"),
    ]
    raw_df = create_arrow_df(
        spark,
        rows,
        "COMPLAINT__TYPE string, `:created_date` timestamp_ntz, Closed_Date timestamp_ntz, `a.b` string",
    )
    clean_df = cleaning.clean_requests(raw_df, "DAMP", 2021)
    assert clean_df.columns == [
        "complaint_type",
        "created_date",
        "closed_date",
        "a.b",
        "closed_in_days",
    ]
    assert_same_rows(clean_df, [("damp wall", *rows[0][1:], 1)])


def test_type_inference_preserves_zip_codes_and_timestamps(spark, city_dir):
    dtypes = dict(loading.extract_and_load(spark, city_dir, infer_types=True).dtypes)
    assert [
        dtypes[name] for name in ("unique_key", "incident_zip", "created_date")
    ] == ["bigint", "string", "timestamp_ntz"]


def test_require_rows_accepts_empty_table_when_minimum_is_zero(spark):
    assert quality.require_rows(create_df(spark, []), 0).isEmpty()


@pytest.fixture
def wide_map_dir(tmp_path, large_scale_joins):
    """Write points spanning more longitude bins than Spark's pivot limit allows."""
    points = [
        request(latitude=40 + i % 3 / 1000, longitude=i / 1000) for i in range(10_001)
    ]
    return write_tables(tmp_path / "wide", service_requests=points)


def test_trends_break_ties_by_type_and_include_zeros(spark):
    counts = [("2021", "a", 9), ("2022", "c", 4), ("2022", "b", 4), (None, "d", 1)]
    pivot_df = nearby.pivot_by_year(
        create_arrow_df(
            spark, counts, "year string, complaint_type string, requests_in_radius long"
        )
    )
    assert list(map(tuple, nearby.rank_by_year(pivot_df, 2022).collect())) == [
        ("b", 0, 4),
        ("c", 0, 4),
        ("a", 9, 0),
    ]
    assert [
        row.complaint_type for row in nearby.rank_by_year(pivot_df, 2030, n=2).collect()
    ] == ["a", "b"]
    assert_same_rows(
        nearby.top_trends(pivot_df, 2022, k=1), [("b", "2021", 0), ("b", "2022", 4)]
    )


@pytest.mark.parametrize(
    "job", [site_study.top_trends, site_study.nearby_demand_trends]
)
def test_trends_require_requests_in_sort_year(spark, awkward_dir, job):
    with pytest.raises(NotEnoughDataError, match="2030"):
        job(spark, awkward_dir, study=Study(sort_year=2030))


def test_pipeline_fails_at_trends_stage_without_nearby_requests_in_sort_year(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(StageError, match="'trends' failed.*2030"):
        end_to_end.run_all_stages(
            spark, awkward_dir, str(tmp_path), Study(sort_year=2030)
        )


@pytest.mark.parametrize("named_folder", [True, False])
def test_archived_year_rewrites_archive_only_when_source_changes(
    spark, tmp_path, named_folder
):
    def make_history(key):
        return [request(key, created_date=ts(f"{year}-05-06")) for year in (2021, 2022)]

    def read_year(data_dir):
        year_df = exports.archived_year(
            spark, data_dir, f"{tmp_path}/out" if named_folder else None
        )
        return sorted(
            map(tuple, year_df.select("unique_key", "_metadata.file_path").collect())
        )

    first_dir, second_dir = (
        write_tables(tmp_path / str(key), request_history=make_history(key))
        for key in (1, 2)
    )
    initial_rows = read_year(first_dir)
    assert read_year(first_dir) == initial_rows
    assert [
        key for key, _ in initial_rows + read_year(second_dir) + read_year(first_dir)
    ] == [1, 2, 1]
    append_parquet_file(tmp_path / "1", "request_history", make_history(3))
    assert [key for key, _ in read_year(first_dir)] == [1, 3]
