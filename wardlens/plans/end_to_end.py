"""End-to-end study pipeline: extract, load, clean, export, report and select a site."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from wardlens.errors import StageError
from wardlens.functions.geo import Point
from wardlens.literals import create_arrow_df
from wardlens.operators import cleaning, grid, nearby, quality, reports
from wardlens.schema import REQUESTS_SCHEMA
from wardlens.session import run_concurrently
from wardlens.settings import Study
from wardlens.sources import inputs
from wardlens.sources.files import read_csv, read_csv_export, write_csv, write_parquet
from wardlens.sources.filesystem import create_file, read_file
from wardlens.sources.published import Output, resumable_run
from wardlens.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

REPORTS = {
    "total": reports.total_count,
    "avg_days": reports.avg_days_to_close,
    "avg_hours": reports.avg_hours_to_update,
    "by_borough": reports.share_by_borough,
    "by_month": reports.share_by_month,
    "by_quarter": reports.share_by_quarter,
}

# Sidecar file in each output folder that stores the row count observed during the write.
_ROW_COUNT = "_row_count"

Reader = Callable[[SparkSession, str], DataFrame]


class _PipelineRun:
    """A single pipeline run, which publishes each stage's output by name and tracks its row count."""

    def __init__(self, spark: SparkSession, out_dir: str, label: str):
        self.spark = spark
        self.out_dir = out_dir
        self.label = label
        self.row_counts: dict[str, int] = {}

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        csv_reader: Reader | None = None,
    ) -> DataFrame:
        """Publish an output unless this run already has, then read it back. Use CSV if ``csv_reader`` is given."""
        output = Output(self.spark, f"{self.out_dir}/{name}")
        try:
            versions = output.versions()
            if versions and versions[-1].label == self.label:
                log.info("stage %s was finished before the restart", name)
                folder, reader = versions[-1].folder, self.spark.read
            else:
                log.info("running stage %s", name)
                df = build()
                write = write_csv if csv_reader else write_parquet
                folder = output.publish(
                    partial(_write_with_row_count, df, write), self.label
                )
                reader = self.spark.read.schema(df.schema)
            published_df = (
                csv_reader(self.spark, folder) if csv_reader else reader.parquet(folder)
            )
            self.row_counts[name] = int(read_file(self.spark, f"{folder}/{_ROW_COUNT}"))
        except Exception as error:
            raise StageError(name, error) from error
        return published_df


def _write_with_row_count(
    rows: DataFrame, write: Callable[[DataFrame, str], None], folder: str
) -> None:
    observation = Observation()
    write(rows.observe(observation, count("*").alias("rows")), folder)
    create_file(
        rows.sparkSession,
        f"{folder}/{_ROW_COUNT}",
        str(observation.get["rows"]).encode(),
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Run all stages in order, each reading the stored upstream outputs, and return each output's ``row_count``.

    Stages that share an input, such as the reports, run concurrently. The first failure stops the run with a
    ``StageError``. Rerunning with the same arguments resumes the incomplete stages; rerunning after a completed run
    replaces all outputs. The run fails if there are no map points, or no nearby requests in the sort year.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    with resumable_run(spark, out_dir, (str(data_dir), study)) as label:
        run = _PipelineRun(spark, out_dir, label)
        clean_df = _load(run, data_dir, study)
        _export_and_report(run, clean_df)
        _run_site_study(run, clean_df, data_dir, study)
    counts = [
        (name, row_count)
        for name, row_count in sorted(run.row_counts.items())
        if name != "extract"
    ]
    return create_arrow_df(spark, counts, "output string, row_count long")


def _load(run: _PipelineRun, data_dir: str, study: Study) -> DataFrame:
    def extract() -> DataFrame:
        requests = inputs.requests(run.spark, data_dir)
        return cleaning.newest_first(
            cleaning.extract(
                requests, [study.kind], *study.extract_window, REQUESTS_SCHEMA.names
            )
        )

    extracted_df = run.stage(
        "extract", extract, partial(read_csv_export, schema=REQUESTS_SCHEMA)
    )
    raw_df = run.stage("raw", lambda: extracted_df)
    return run.stage(
        "clean", lambda: cleaning.clean_requests(raw_df, study.kind, study.year)
    )


def _export_and_report(run: _PipelineRun, clean_df: DataFrame) -> None:
    _, exported_df = run_concurrently(
        run.spark,
        partial(
            run.stage,
            "csv_export",
            lambda: clean_df,
            partial(read_csv_export, schema=clean_df.schema),
        ),
        partial(run.stage, "parquet_export", lambda: clean_df),
    )
    run_concurrently(
        run.spark,
        partial(run.stage, "top_types", partial(reports.top_types, exported_df)),
        *[
            partial(run.stage, name, partial(report, clean_df))
            for name, report in REPORTS.items()
        ],
    )


def _run_site_study(
    run: _PipelineRun, clean_df: DataFrame, data_dir: str, study: Study
) -> None:
    points = grid.geo_points(clean_df, study.kind, study.area)
    decimals = study.cell_decimals
    hotspot = run.stage(
        "hotspot",
        lambda: grid.hotspot(quality.require_rows(points, what="map points"), decimals),
    )

    def build_demand_matrix() -> DataFrame:
        site = Point(*hotspot.select("avg_lat", "avg_lon").first())
        return nearby.demand_matrix(
            inputs.history(run.spark, data_dir),
            site,
            study.radius_miles,
            study.sort_year,
        )

    *_, matrix = run_concurrently(
        run.spark,
        partial(
            run.stage,
            "heatmap",
            lambda: grid.density_grid(materialize(grid.grid_counts(points, decimals))),
        ),
        partial(
            run.stage, "ring", lambda: nearby.hotspot_ring(hotspot, study.radius_miles)
        ),
        partial(run.stage, "matrix", build_demand_matrix, _read_matrix),
    )
    run.stage(
        "trends",
        lambda: nearby.top_trends(
            nearby.require_year(matrix, study.sort_year), study.sort_year
        ),
    )


def _read_matrix(spark: SparkSession, folder: str) -> DataFrame:
    raw_df = read_csv(spark, folder, types={})
    return raw_df.withColumns(
        {year: col(year).cast("long") for year in raw_df.columns[1:]}
    )
