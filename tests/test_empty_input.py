"""Test that, on empty tables, every job returns the expected empty-input result or raises a clear error."""

import pytest

from tests.compare import assert_matches_sql, get_reference_sql
from tests.tables import write_tables
from wardlens import NotEnoughDataError, StageError
from wardlens.jobs import all_jobs
from wardlens.plans import checks, end_to_end, loading, onboarding, site_study

JOBS_REQUIRING_ROWS = {
    checks.require_points,
    end_to_end.run_all_stages,
    loading.ingest_and_clean,
    loading.validated_load,
    onboarding.onboard_portal,
    *(
        job
        for job in all_jobs().values()
        if job.__module__ == site_study.__name__ and job != site_study.density_grid
    ),
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", all_jobs().values())
def test_job_on_empty_tables(spark, empty_dir, job):
    if job in JOBS_REQUIRING_ROWS:
        with pytest.raises(
            (NotEnoughDataError, StageError),
            match="no site|found 0|no record|no CSV file",
        ):
            job(spark, empty_dir)
    elif get_reference_sql(job):
        assert_matches_sql(job(spark, empty_dir), get_reference_sql(job), empty_dir)
    else:
        assert job(spark, empty_dir).collect() == []
