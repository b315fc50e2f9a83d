"""Service-level metrics: time to close, backlog, deadline compliance and repeat complaints."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import lifecycle, sketches, timelines
from wardlens.operators.cleaning import normalize_case, filter_by_kind
from wardlens.plans.selections import clean_rows
from wardlens.settings import SNAPSHOT_TIME, Study
from wardlens.sources import inputs


def closing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of days to close for historical requests, by borough and complaint type."""
    return lifecycle.closing_time_percentiles(
        normalize_case(inputs.history(spark, data_dir)), ["borough", "complaint_type"]
    )


def approx_closing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of hours to close, by agency and year and across all years."""
    return sketches.approx_closing_percentiles(inputs.history(spark, data_dir))


def closure_survival(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compute each borough's days-to-close survival curve for the study year, treating open complaints as censored."""
    return lifecycle.closure_survival(
        normalize_case(clean_rows(spark, data_dir, study)), as_of
    )


def daily_backlog(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each borough's historical end-of-day backlog of open ``study.kind`` requests."""
    return lifecycle.daily_backlog(
        normalize_case(filter_by_kind(inputs.history(spark, data_dir), study.kind))
    )


def overdue_by_agency(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count on-time, late and overdue requests by agency and complaint type."""
    return lifecycle.deadline_outcomes(
        normalize_case(inputs.requests(spark, data_dir)),
        ["agency", "complaint_type"],
        as_of,
    )


def repeat_after_closure(
    spark: SparkSession, data_dir: str, study: Study = Study(), within_hours: int = 720
) -> DataFrame:
    """Compute each building's rate of repeat complaints soon after a closure, an indicator of ineffective repairs."""
    return timelines.repeat_after_closure(
        filter_by_kind(inputs.history(spark, data_dir), study.kind), within_hours
    )
