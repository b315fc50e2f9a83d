"""Test that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from tests.compare import assert_matches_sql, get_reference_sql
from wardlens.jobs import all_jobs
from wardlens.plans import maintenance, maps, markets, reports, service_levels, siting

SQL_BY_JOB = {
    job: get_reference_sql(job) for job in all_jobs().values() if get_reference_sql(job)
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.usefixtures("large_scale_joins")
@pytest.mark.parametrize(
    "job",
    [
        reports.share_by_zip,
        maps.best_covering_cells,
        siting.site_demand_by_year,
        siting.nearest_site_workload,
        siting.batch_site_studies,
        service_levels.repeat_after_closure,
        markets.cross_sell_types,
        markets.service_bundles,
        maintenance.fill_missing_coordinates,
    ],
)
def test_job_matches_reference_sql_without_broadcasts_and_with_split_keys(
    spark, awkward_dir, job
):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)
