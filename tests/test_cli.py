"""Tests for the command-line interface."""

import inspect
import subprocess
import sys

import pytest
from tests.tables import ts, request, write_tables
from wardlens import Study, cli
from wardlens.jobs import all_jobs
from wardlens.plans import loading

# Simulates an external consumer that relies on the output directory layout without importing wardlens.
EXTERNAL_READER_SCRIPT = """
import os, pyarrow.parquet
current = max(os.listdir("_published")).partition(".")[0]
print(current, pyarrow.parquet.read_table(current)["unique_key"].to_pylist())
"""


def parse_job_arguments(job, *argv):
    argv += ("--out-dir", "out") * ("out_dir" in inspect.signature(job).parameters)
    return cli.job_arguments(
        job, vars(cli.build_parser().parse_args([job.__name__, "data", *argv]))
    )


def test_cli_defaults_match_job_defaults():
    for job in all_jobs().values():
        defaults = {
            name: param.default
            for name, param in list(inspect.signature(job).parameters.items())[2:]
        }
        assert parse_job_arguments(job) == {
            name: "out" if name == "out_dir" else value
            for name, value in defaults.items()
        }


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["export_clean_parquet", "data"])
    assert "required: --out-dir" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_external_reader_sees_only_current_export(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        service_requests=[request(1, created_date=ts("2023-05-06")), request(2)],
    )
    for year in ("2023", "2024"):
        cli.main(
            [
                "export_clean_parquet",
                data_dir,
                "--year",
                year,
                "--out-dir",
                f"{tmp_path}/out",
            ]
        )
    export_dir = tmp_path / "out" / "clean_parquet"
    current_version, keys = subprocess.check_output(
        [sys.executable, "-c", EXTERNAL_READER_SCRIPT], cwd=export_dir, text=True
    ).split()
    assert keys == "[2]"
    assert capsys.readouterr().out.endswith(
        f"{export_dir}: {export_dir / current_version}\n"
    )


def test_options_are_parsed_to_expected_types():
    parsed = parse_job_arguments(
        loading.extract_requests,
        *"--year 2021 --types a b --window 2021-01-01 2021-02-01T12:00".split(),
    )
    assert parsed["study"] == Study(year=2021)
    assert (parsed["types"], parsed["window"]) == (
        ["a", "b"],
        [ts("2021-01-01"), ts("2021-02-01 12:00")],
    )


@pytest.mark.usefixtures("spark")
def test_expected_error_prints_message_and_returns_nonzero_exit_code(
    awkward_dir, capsys
):
    assert cli.main(["hotspot", awkward_dir, "--area", "NOWHERE"]) == 1
    assert "no located 'elevator' requests in NOWHERE" in capsys.readouterr().err
