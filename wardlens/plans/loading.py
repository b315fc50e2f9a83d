"""Ingestion jobs that load portal records and downloads into the raw and clean tables."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.errors import NotEnoughDataError
from wardlens.operators import cleaning, downloads, quality
from wardlens.plans.selections import clean_rows
from wardlens.schema import PORTAL_FIELDS, REQUEST_FIELDS
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.catalog import register_external_table, replace_table
from wardlens.sources.files import read_csv
from wardlens.sources.filesystem import list_names
from wardlens.sources.landing import read_landed_csv
from wardlens.sources.published import Output, publish_csv, publish_parquet
from wardlens.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Columns returned by ingest_and_clean; the stored tables retain all columns.
SUMMARY_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "resolution_description",
    "borough",
    "latitude",
    "longitude",
    "created_at",
    "updated_at",
    "closed_in_days",
]


def extract_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    types: Sequence[str] | None = None,
    window: tuple[datetime, datetime] | None = None,
    fields: Sequence[str] = tuple(PORTAL_FIELDS),
) -> DataFrame:
    """Filter requests by complaint type and time window and write them to the CSV output ``extract``, newest first.

    ``types`` and ``window`` default to the study's settings. Returns the filtered DataFrame rather than reading the
    output back, because the CSV round trip does not preserve empty strings.
    """
    types = [study.kind] if types is None else types
    extracted_df = cleaning.extract(
        inputs.requests(spark, data_dir),
        types,
        *(window or study.extract_window),
        fields,
    )
    publish_csv(
        cleaning.newest_first(extracted_df),
        f"{resolve_output_folder(spark, out_dir)}/extract",
    )
    return extracted_df


def extract_and_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    infer_types: bool = False,
) -> DataFrame:
    """Write the study's extract, including system timestamps, and load it into the table ``extracted_requests``.

    Column types are looked up by name, or inferred from the data if ``infer_types`` is set.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    extract_requests(spark, data_dir, out_dir, study, fields=list(REQUEST_FIELDS))
    (extract_dir,) = Output(spark, f"{out_dir}/extract").folders()
    extracted_df = read_csv(spark, extract_dir, None if infer_types else REQUEST_FIELDS)
    return replace_table(
        extracted_df, "extracted_requests", f"{out_dir}/extracted_requests"
    )


def store_raw_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "portal_requests",
) -> DataFrame:
    """Create or replace a catalog table from the portal records, with normalized column names."""
    raw_df = cleaning.normalize_columns(inputs.requests(spark, data_dir))
    return replace_table(
        raw_df, table, f"{resolve_output_folder(spark, out_dir)}/{table}"
    )


def load_raw_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "raw_requests",
    landing_dir: str | None = None,
) -> DataFrame:
    """Overwrite the raw table with all valid downloaded records, tolerating schema drift in the headers.

    Reads from the downloads table, or from the CSV files in ``landing_dir`` if given. Unknown columns are stored in the
    table's ``extra_fields`` map. Invalid records go to the table ``<table>_rejected``, and failed downloads to the
    output ``failed_downloads``.
    """
    downloads_df = _read_downloads(spark, data_dir, landing_dir)
    raw_df = _load_downloads(
        downloads_df, resolve_output_folder(spark, out_dir), table, allow_empty=True
    )
    return raw_df.drop("extra_fields")


def clean_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    table: str = "clean_requests",
) -> DataFrame:
    """Overwrite the clean table with requests matching the study's year and complaint type, adding days to close."""
    return replace_table(
        clean_rows(spark, data_dir, study),
        table,
        f"{resolve_output_folder(spark, out_dir)}/{table}",
    )


def ingest_and_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
    landing_dir: str | None = None,
) -> DataFrame:
    """Load downloads into the tables ``ingested_raw`` and ``ingested_clean``, then export ``clean_csv``.

    The clean table includes every column from its rows' source files, including unknown ones. If no records can be
    loaded, the job fails without replacing any table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_df = _load_downloads(
        _read_downloads(spark, data_dir, landing_dir),
        out_dir,
        "ingested_raw",
        allow_empty=False,
    )
    in_scope_df = downloads.flatten_extra_fields(
        raw_df.filter(cleaning.is_in_study_scope(study.kind, study.year))
    )
    clean_df = cleaning.clean_requests(in_scope_df, study.kind, study.year)
    stored_df = replace_table(clean_df, "ingested_clean", f"{out_dir}/ingested_clean")
    publish_csv(stored_df, f"{out_dir}/clean_csv")
    log.info(
        "ingested_clean has %d rows and the schema %s",
        stored_df.count(),
        stored_df.schema.simpleString(),
    )
    return stored_df.select(*SUMMARY_COLUMNS)


def validated_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    minimum_rows: int = 1,
) -> DataFrame:
    """Publish requests that pass lifecycle validation to ``validated`` and the rest to ``quarantine``.

    Fails before writing anything if fewer than ``minimum_rows`` requests are valid. Returns the validation verdict for
    every written row.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    checked_df = quality.with_verdict(
        cleaning.add_closed_in_days(inputs.requests(spark, data_dir))
    )
    is_valid = col("verdict") == "accepted"
    valid_df = quality.require_rows(
        checked_df.filter(is_valid), minimum_rows, "accepted rows"
    )
    quarantined_df = publish_parquet(
        checked_df.filter(~is_valid), f"{out_dir}/quarantine"
    )
    published_df = publish_parquet(valid_df.drop("verdict"), f"{out_dir}/validated")
    stored_df = published_df.withColumn("verdict", lit("accepted")).unionByName(
        quarantined_df
    )
    return stored_df.select(
        "unique_key", "created_date", "closed_date", "closed_in_days", "verdict"
    )


def _read_downloads(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    return (
        read_landed_csv(spark, landing_dir)
        if landing_dir
        else inputs.downloads(spark, data_dir)
    )


def _load_downloads(
    downloads_df: DataFrame, out_dir: str, table: str, allow_empty: bool
) -> DataFrame:
    """Partition records by validity and register each partition as a table. A single write parses each file once."""
    spark = downloads_df.sparkSession
    failed_count = publish_parquet(
        downloads.failed_downloads(downloads_df), f"{out_dir}/failed_downloads"
    ).count()
    if failed_count:
        log.warning(
            "%d downloads failed and were not loaded; see %s/failed_downloads",
            failed_count,
            out_dir,
        )

    parsed_df = downloads.parse_records(downloads_df)

    def write_partitions(folder: str) -> None:
        parsed_df.withColumn("sound", col("reason").isNull()).write.partitionBy(
            "sound"
        ).parquet(folder)
        if not allow_empty and "sound=true" not in list_names(spark, folder):
            raise NotEnoughDataError("no record could be loaded from the downloads")

    folder = Output(spark, f"{out_dir}/{table}").publish(write_partitions)
    register_external_table(
        spark,
        f"{table}_rejected",
        f"{folder}/sound=false",
        downloads.get_rejected_records(parsed_df).schema,
    )
    return register_external_table(
        spark, table, f"{folder}/sound=true", downloads.accepted(parsed_df).schema
    )
