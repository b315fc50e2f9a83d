"""Ingest files from a portal that has no predefined schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.operators import cleaning
from wardlens.operators.quality import require_columns
from wardlens.settings import Study
from wardlens.sources.catalog import replace_table
from wardlens.sources.files import read_csv
from wardlens.workspace import resolve_output_folder


def onboard_portal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Mapping[str, str] | None = None,
    study: Study = Study(),
    table: str = "onboarded",
) -> DataFrame:
    """Load a folder of another city's CSV files into the tables ``<table>_raw`` and ``<table>_clean``.

    ``columns`` maps source headers to canonical column names. After renaming, ``complaint_type``, ``created_date`` and
    ``closed_date`` must be present. The schema is inferred from all records. A record with the wrong number of fields
    fails the job before either table is replaced. Returns the stored clean table.
    """
    out_dir, columns = resolve_output_folder(spark, out_dir), columns or {}
    source_df = require_columns(read_csv(spark, data_dir), list(columns))
    renamed_df = cleaning.normalize_columns(
        source_df.toDF(*[columns.get(name, name) for name in source_df.columns])
    )
    require_columns(renamed_df, ["complaint_type", "created_date", "closed_date"])
    raw_df = replace_table(renamed_df, f"{table}_raw", f"{out_dir}/{table}_raw")
    typed_df = raw_df.withColumn(
        "created_date", col("created_date").cast("timestamp_ntz")
    )
    clean_df = cleaning.clean_requests(typed_df, study.kind, study.year)
    return replace_table(clean_df, f"{table}_clean", f"{out_dir}/{table}_clean")
