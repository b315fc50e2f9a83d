"""Test exports for external tools and ingestion of files from other cities' portals."""

from datetime import date

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.tables import ts, request, write_tables
from wardlens import MissingColumnsError, cli
from wardlens.plans import exports, onboarding


@pytest.fixture
def two_years(tmp_path):
    return write_tables(
        tmp_path,
        service_requests=[request(1, created_date=ts("2023-05-06")), request(2)],
    )


def read_published_keys(out_dir):
    """Recursively read the unique keys under the stable CSV and Parquet export paths."""
    pattern = f"{out_dir}/clean_elevator_requests.{{0}}/**/*.{{0}}"
    return [
        duckdb.sql(f"SELECT unique_key FROM '{pattern.format(fmt)}'").fetchall()
        for fmt in ("csv", "parquet")
    ]


def test_export_paths_contain_only_latest_complete_release(
    spark, two_years, tmp_path, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("disk lost")

    out_dir = f"{tmp_path}/out"
    exports.publish_for_outside_readers(spark, two_years, out_dir)
    assert read_published_keys(out_dir) == [[(2,)], [(2,)]]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(exports, "write_parquet", raise_disk_error)
        exports.publish_for_outside_readers(spark, two_years, out_dir, years=[2023])
    assert read_published_keys(out_dir) == [[(2,)], [(2,)]]
    assert (
        exports.publish_for_outside_readers(
            spark, two_years, out_dir, years=[1999]
        ).collect()
        == []
    )
    assert read_published_keys(out_dir) == [[], []]
    assert len(list(tmp_path.glob("out/_releases/before-*.parquet"))) == 2


def test_publish_does_not_overwrite_unmanaged_file(spark, two_years, tmp_path):
    unmanaged_file = tmp_path / "clean_elevator_requests.csv"
    unmanaged_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        exports.publish_for_outside_readers(spark, two_years, str(tmp_path))
    assert unmanaged_file.read_text() == "not ours"


def test_onboard_portal_requires_only_column_mapping(spark, tmp_path):
    # Synthetic test data; the last file is deliberately malformed.
    portal_dir = tmp_path / "portal"
    portal_dir.mkdir()
    (portal_dir / "a.csv").write_bytes(
        b"Nr,Art,Von,Bis\n1,Aufzug,2021-03-01 10:00:00,2021-03-04\n2,Licht,2021-03-02,\n"
    )
    (portal_dir / "b.csv").write_bytes(
        b'Bis,Von,Art,Nr\r\n,2021-12-31 23:59:59.5,"AUFZUG\r\nalt",3\r\n'
    )
    command = [
        "onboard_portal",
        str(portal_dir),
        "--out-dir",
        f"{tmp_path}/out",
        "--kind",
        "aufzug",
        "--year",
        "2021",
    ]
    command += [
        "--table",
        "other",
        "--columns",
        "Art=complaint_type",
        "Von=created_date",
        "Bis=closed_date",
    ]
    assert cli.main(command) == 0
    assert_same_rows(
        spark.table("other_clean"),
        [
            (1, "aufzug", ts("2021-03-01 10:00"), date(2021, 3, 4), 3),
            (3, "aufzug\r\nalt", ts("2021-12-31 23:59:59.5"), None, None),
        ],
    )
    with pytest.raises(MissingColumnsError, match="Typ"):
        onboarding.onboard_portal(
            spark, str(portal_dir), columns={"Typ": "complaint_type"}
        )
    (portal_dir / "c.csv").write_bytes(b"Nr,Art,Von,Bis\n4,Aufzug\n")
    with pytest.raises(Exception, match="wrong number of fields"):
        cli.main(command)
    assert spark.table("other_raw").count() == 3
