"""Standard reports on complaints in the study year."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import cleaning, reports
from wardlens.plans.selections import clean_rows
from wardlens.settings import Study
from wardlens.sources import inputs


def total_count(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the total complaint count."""
    return reports.total_count(clean_rows(spark, data_dir, study))


def avg_days_to_close(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the average number of days from a complaint's creation to its closure."""
    return reports.avg_days_to_close(clean_rows(spark, data_dir, study))


def avg_hours_to_update(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the average number of hours from a complaint's publication on the portal to its last update."""
    return reports.avg_hours_to_update(clean_rows(spark, data_dir, study))


def share_by_borough(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the complaint count and share per borough, sorted by count descending."""
    return reports.share_by_borough(clean_rows(spark, data_dir, study))


def share_by_month(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the complaint count and share per month, sorted by count descending."""
    return reports.share_by_month(clean_rows(spark, data_dir, study))


def share_by_quarter(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the complaint count and share per quarter, sorted by count descending."""
    return reports.share_by_quarter(clean_rows(spark, data_dir, study))


def share_by_zip(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Rank ZIP codes by complaint count and share."""
    return reports.share_by_zip(clean_rows(spark, data_dir, study))


def share_by_year(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the yearly count and share of archived complaints of the study's type."""
    return reports.share_by_year(
        cleaning.filter_by_kind(inputs.history(spark, data_dir), study.kind)
    )


def top_types(
    spark: SparkSession, data_dir: str, study: Study = Study(), k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent complaint types."""
    return reports.top_types(clean_rows(spark, data_dir, study), k)


def preview_closed(
    spark: SparkSession, data_dir: str, study: Study = Study(), n: int = 10
) -> DataFrame:
    """Return the ``n`` most recent closed complaints for spot-checking their computed durations."""
    return reports.preview_closed(clean_rows(spark, data_dir, study), n)


def insight_summary(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return stakeholder KPIs: volume, resolution time, top borough, month and quarter, and the recommended site."""
    return reports.insight_summary(
        clean_rows(spark, data_dir, study), study.kind, study.area, study.cell_decimals
    )
