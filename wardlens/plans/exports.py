"""Export jobs for external tools and more efficient reads. Every result is read back from the written output."""

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from wardlens.functions.geo import has_finite_coordinates
from wardlens.functions.times import month_label, month_index, year_label
from wardlens.operators import reports
from wardlens.plans.loading import clean_requests
from wardlens.plans.selections import clean_rows
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.catalog import register_external_table, replace_table
from wardlens.sources.files import (
    read_csv_export,
    read_parquet,
    write_csv,
    write_parquet,
)
from wardlens.sources.filesystem import fingerprint_path
from wardlens.sources.published import Output, publish_csv, publish_parquet
from wardlens.sources.releases import publish_outputs
from wardlens.workspace import materialize, resolve_output_folder, get_shared_folder

log = logging.getLogger(__name__)


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the clean rows as the CSV output ``clean_csv``."""
    return publish_csv(
        clean_rows(spark, data_dir, study),
        f"{resolve_output_folder(spark, out_dir)}/clean_csv",
    )


def export_clean_parquet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the clean rows as the Parquet output ``clean_parquet``."""
    return publish_parquet(
        clean_rows(spark, data_dir, study),
        f"{resolve_output_folder(spark, out_dir)}/clean_parquet",
    )


def export_clean_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Write the clean table, export it as CSV and Parquet, and return the Parquet export's top ten complaint types."""
    out_dir = resolve_output_folder(spark, out_dir)
    clean_df = clean_requests(spark, data_dir, out_dir, study)
    publish_csv(clean_df, f"{out_dir}/clean_csv")
    return reports.top_types(publish_parquet(clean_df, f"{out_dir}/clean_parquet"))


def publish_for_outside_readers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kind: str = Study.kind,
    years: Sequence[int] = (2023, 2024),
) -> DataFrame:
    """Publish each year's clean rows in turn to ``clean_<kind>_requests.csv`` and ``.parquet`` for external tools.

    Both paths are stable across runs and contain only the latest release. Returns monthly aggregates of the final
    contents of each path.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    stem = "_".join(["clean", *re.findall(r"\w+", kind.lower()), "requests"])
    csv_name = f"{stem}.csv"
    parquet_name = f"{stem}.parquet"
    for year in years:
        clean_df = clean_rows(spark, data_dir, Study(kind, year))
        publish_outputs(
            spark,
            out_dir,
            {
                csv_name: partial(write_csv, clean_df),
                parquet_name: partial(write_parquet, clean_df),
            },
        )
        log.info(
            "released %d at %s/%s and %s/%s",
            year,
            out_dir,
            csv_name,
            out_dir,
            parquet_name,
        )

    def aggregate_by_month(output_name: str, df: DataFrame) -> DataFrame:
        return df.groupBy(
            lit(output_name).alias("path"),
            month_label(month_index("created_date")).alias("month"),
        ).agg(
            count("*").alias("requests"),
            count("closed_in_days").alias("closed_requests"),
            F.sum("closed_in_days").alias("total_days"),
        )

    parquet_df = read_parquet(spark, f"{out_dir}/{parquet_name}")
    csv_df = read_csv_export(spark, f"{out_dir}/{csv_name}", parquet_df.schema)
    return materialize(
        aggregate_by_month(csv_name, csv_df).union(
            aggregate_by_month(parquet_name, parquet_df)
        )
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw table as ``raw_csv`` and read it back. The only change is that empty strings become null."""
    return publish_csv(
        inputs.requests(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/raw_csv",
    )


def archive_history_by_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "request_archive",
) -> DataFrame:
    """Write the archive to a catalog table partitioned by year and return summary statistics per partition."""
    return materialize(
        _get_or_create_archive_table(spark, data_dir, out_dir, table, rewrite=True)
        .groupBy("year")
        .agg(
            count("*").alias("requests"),
            count_distinct("unique_key").alias("distinct_keys"),
            count_if(has_finite_coordinates()).alias("located"),
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
        )
    )


def archived_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    table: str = "request_archive",
) -> DataFrame:
    """Read ``study.sort_year`` from the archive table, using partition pruning to skip other years.

    The table is written first only if it is missing or the archive's source files have changed.
    """
    return _get_or_create_archive_table(
        spark, data_dir, out_dir, table, rewrite=False
    ).filter(col("year") == str(study.sort_year))


def _get_or_create_archive_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: str, rewrite: bool
) -> DataFrame:
    """Return the archive table, rebuilding it if it is missing or stale, or if ``rewrite`` is set.

    Each version is labelled with the source fingerprint. Without ``out_dir``, the folder name includes it too.
    """
    fingerprint = fingerprint_path(spark, inputs.table_path(data_dir, inputs.HISTORY))
    path = f"{resolve_output_folder(spark, out_dir or f'{get_shared_folder(spark)}/wardlens-{fingerprint}')}/{table}"
    history_df = inputs.history(spark, data_dir).withColumn(
        "year", year_label(F.year("created_date"))
    )
    versions = Output(spark, path).versions()
    if rewrite or not versions or versions[-1].label != fingerprint:
        return replace_table(history_df, table, path, ["year"], fingerprint)
    return register_external_table(
        spark, table, versions[-1].folder, history_df.schema, ["year"]
    )
