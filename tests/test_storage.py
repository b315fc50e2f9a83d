"""Test file I/O, incremental tables, catalog tables and the shared folder."""

import csv
import math
import os
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, spark_partition_id, when

from tests.compare import assert_same_rows
from tests.faults import unreadable
from tests.tables import ts
from wardlens import workspace
from wardlens.literals import create_arrow_df
from wardlens.sources import catalog, files
from wardlens.sources.incremental import (
    REMOVED,
    AppendTable,
    UpsertTable,
    PartitionedTable,
)


def fail_on_last_row(df):
    """Return a DataFrame that raises an error when it evaluates the last test row (id >= 2)."""
    return df.withColumn(
        "id", when(col("id") < 2, col("id")).otherwise(raise_error("lost"))
    )


def test_exports_are_standard_csv(spark, tmp_path):
    files.write_csv(
        create_arrow_df(spark, [(1, ' say "hi",\\ ')], "id int, note string"),
        f"{tmp_path}/export",
    )
    with next(tmp_path.glob("export/*.csv")).open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["id", "note"], ["1", ' say "hi",\\ ']]


def test_csv_types_are_declared_by_name_or_inferred(spark, tmp_path):
    path = tmp_path / "landed.csv"
    path.write_bytes(
        b':ID,zip,a.b,seen,note\r\n1,00501,2,2024-03-10T02:30:00.5Z,"x\r\ny"\r\n2,10001,2.5,,\r\n'
    )
    inferred_df = files.read_csv(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "timestamp_ntz",
        "string",
    ]
    assert_same_rows(
        inferred_df,
        [
            (1, "00501", 2.0, ts("2024-03-10 02:30:00.5"), "x\r\ny"),
            (2, "10001", 2.5, None, None),
        ],
    )
    assert [
        dtype for _, dtype in files.read_csv(spark, str(path), {"id": "int"}).dtypes
    ] == ["int", *["string"] * 4]


def test_csv_infers_dates_space_separated_timestamps_and_scientific_notation(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "day,time,mixed,real,no_day,code\n"
        "2024-01-01,2024-03-10 02:30:00,2024-01-01,3.0E-4,2024-02-30,1234567890123456789012\n"
        "2024-02-29,2024-01-01 10:00,2024-01-01 10:00:00,7,2024-01-01,1\n"
    )
    ten_am = ts("2024-01-01 10:00")
    assert_same_rows(
        files.read_csv(spark, str(tmp_path)),
        [
            (
                date(2024, 1, 1),
                ts("2024-03-10 02:30"),
                ts("2024-01-01"),
                0.0003,
                "2024-02-30",
                "1234567890" * 2 + "12",
            ),
            (date(2024, 2, 29), ten_am, ten_am, 7.0, "2024-01-01", "1"),
        ],
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, multi_line):
    (tmp_path / "a [1] 100%.csv").write_bytes(b"\xef\xbb\xbfborough,kind\nBRONX,Damp\n")
    (tmp_path / "b.csv").write_bytes(
        b'"kind","borough"\r\nElevator,QUEENS\r\n\r\n"Wiring","BRONX"\r\nNoise,\r\n'
    )
    (tmp_path / "c.csv").write_bytes(b"kind\r\nRodent\r\n\r\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    assert_same_rows(
        files.read_csv(spark, str(tmp_path), multi_line=multi_line).select(
            "borough", "kind"
        ),
        [
            ("BRONX", "Damp"),
            ("QUEENS", "Elevator"),
            ("BRONX", "Wiring"),
            (None, "Noise"),
            (None, "Rodent"),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_preserves_special_characters(spark, tmp_path, line_end):
    rng = random.Random(5)
    tokens = ['"', ",", "\n", "\r\n", "\rx", "\\", " ", "\t", "#", "é", "0"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3)]
        for _ in range(1000)
    ]
    with (tmp_path / "foreign.csv").open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [["a", "b", "c"], *rows]
        )
    assert_same_rows(files.read_csv(spark, str(tmp_path), types={}), rows)


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("record", ["1,2,3", "1"])
def test_csv_record_with_wrong_field_count_raises(spark, tmp_path, record, multi_line):
    (tmp_path / "ragged.csv").write_text(f"a,b\n1,2\n{record}\n")
    with pytest.raises(Exception, match="wrong number of fields"):
        files.read_csv(spark, str(tmp_path), types={}, multi_line=multi_line).count()


def test_csv_is_split_across_partitions_when_multi_line_is_disabled(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        "id\n" + "".join(f"{row_id}\n" for row_id in range(500))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    rows = (
        files.read_csv(session, str(tmp_path), multi_line=False)
        .select("id", spark_partition_id())
        .collect()
    )
    assert sorted(row_id for row_id, _ in rows) == list(range(500))
    assert len({partition_id for _, partition_id in rows}) > 1


def test_append_table_compaction_preserves_rows_and_batch_idempotency(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), fold_after=2)
    for batch_id in "abcda":
        table.merge(spark.range(1), batch_id)
    assert (table.read().count(), len(table.folders())) == (4, 2)


@pytest.mark.parametrize("fold_after", [2, 16])
def test_upsert_table_matches_reference_dict(spark, tmp_path, fold_after):
    table, expected = UpsertTable(spark, str(tmp_path), ["key"], fold_after), {}
    rng = random.Random(4)
    for batch_id in range(6):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *"abcdef"], 3)
        ]
        table.merge(
            create_arrow_df(
                spark, changes, f"key string, value int, {REMOVED} boolean"
            ),
            f"batch {batch_id}",
        )
        expected |= {key: (value, removed) for key, value, removed in changes}
        assert_same_rows(
            table.read(),
            [(key, value) for key, (value, removed) in expected.items() if not removed],
        )
    assert len(table.folders()) <= fold_after


def test_compaction_does_not_read_or_rewrite_unchanged_partitions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["id"], fold_after=2, partition=expr("id div 1000")
    )
    table.merge(spark.range(5000).withColumn("value", lit(0)))
    with unreadable(tmp_path.glob("*/part=[0-3]/*.parquet")):
        for value in (1, 2, 3):
            table.merge(spark.range(4000, 4002).withColumn("value", lit(value)))
    assert [
        len(list(tmp_path.glob(f"*/part={partition_id}"))) for partition_id in range(5)
    ] == [1, 1, 1, 1, 5]
    assert_same_rows(table.read().groupBy("value").count(), [(0, 4998), (3, 2)])
    assert len(table.superseded()) == 2


def test_partitions_are_fully_overwritten_and_keep_string_values(spark, tmp_path):
    initial_df = create_arrow_df(
        spark, [(1, "01"), (2, "01"), (3, "02"), (4, None)], "id int, part string"
    )
    table = PartitionedTable(spark, str(tmp_path), initial_df.schema, "part")
    table.replace_partitions(initial_df, "first")
    table.replace_partitions(
        create_arrow_df(spark, [(5, "01"), (6, "a:b")], "id int, part string"), "second"
    )
    assert_same_rows(table.read(), [(5, "01"), (3, "02"), (4, None), (6, "a:b")])
    assert table.partitions_written("second") == {"01", "a:b"}


def test_catalog_table_is_replaced_only_after_successful_write(spark, tmp_path):
    path = f"{tmp_path}/o'clock table"
    catalog.replace_table(spark.range(5), "replaced", path)
    catalog.replace_table(spark.table("replaced").filter("id < 4"), "replaced", path)
    with pytest.raises(Exception, match="lost"):
        catalog.replace_table(fail_on_last_row(spark.range(3)), "replaced", path)
    assert catalog.read_table(spark, "spark_catalog.default.replaced").count() == 4


def test_replace_table_handles_relative_path_and_shadowing_temp_view(spark, tmp_path):
    spark.range(9).createOrReplaceTempView("shadowed")
    assert (
        catalog.replace_table(
            spark.range(2), "shadowed", os.path.relpath(tmp_path)
        ).count()
        == 2
    )


def test_replace_table_rolls_back_when_rename_fails(spark, tmp_path, monkeypatch):
    catalog.replace_table(spark.range(5), "reshaped", str(tmp_path))
    original_rename, calls = catalog._rename, []

    def fail_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("catalog lost")
        original_rename(*args)

    monkeypatch.setattr(catalog, "_rename", fail_on_second_call)
    with pytest.raises(OSError, match="catalog lost"):
        catalog.replace_table(spark.range(2).toDF("other"), "reshaped", str(tmp_path))
    assert spark.table("reshaped").count() == 5
    assert catalog.replace_table(
        spark.range(1).toDF("other"), "reshaped", str(tmp_path)
    ).columns == ["other"]


def test_outputs_and_checkpoints_use_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert Path(workspace.resolve_output_folder(spark, None)).parent == Path(
        shared_folder
    )
    workspace.materialize(spark.range(1))
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
