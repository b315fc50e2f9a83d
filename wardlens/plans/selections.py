"""Non-materialized views of the raw table, for inspecting each extraction and cleaning step in isolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import cleaning, grid
from wardlens.schema import PORTAL_FIELDS
from wardlens.settings import Study
from wardlens.sources import inputs


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw requests table directly from its source."""
    return inputs.requests(spark, data_dir)


def select_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = tuple(PORTAL_FIELDS)
) -> DataFrame:
    """Select ``fields`` from all requests, defaulting to the portal's fields."""
    return cleaning.select_fields(inputs.requests(spark, data_dir), fields)


def filter_between(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return requests of any type created within the extract window (bounds inclusive)."""
    return cleaning.filter_between(
        inputs.requests(spark, data_dir), "created_date", *study.extract_window
    )


def filter_one_of(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return requests whose complaint type equals ``study.kind`` (case-insensitive)."""
    return cleaning.filter_one_of(
        inputs.requests(spark, data_dir), "complaint_type", [study.kind]
    )


def filter_contains(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return requests whose complaint type contains ``study.kind`` (case-insensitive)."""
    return cleaning.filter_contains(
        inputs.requests(spark, data_dir), "complaint_type", study.kind
    )


def filter_year(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return requests of any type created in the study year."""
    return cleaning.filter_year(
        inputs.requests(spark, data_dir), "created_date", study.year
    )


def lowercase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with ``complaint_type`` lowercased."""
    return cleaning.lowercase_values(inputs.requests(spark, data_dir), "complaint_type")


def add_closed_in_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with the number of days from creation to closure."""
    return cleaning.add_closed_in_days(inputs.requests(spark, data_dir))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all requests by ``created_date`` descending, nulls first."""
    return cleaning.newest_first(inputs.requests(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Return the cleaned requests as a view, so reports benefit from column pruning."""
    return cleaning.clean_requests(
        inputs.requests(spark, data_dir), study.kind, study.year
    )


def geo_points(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Return the coordinates of requests matching the study's year, borough and exact complaint type."""
    return grid.geo_points(clean_rows(spark, data_dir, study), study.kind, study.area)
