"""Test scalability properties: predicate pushdown, column and partition pruning, early limits and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.compare import assert_same_rows
from wardlens.operators import cleaning, downloads, joins, ranking, versions
from wardlens.plans import (
    exports,
    reports,
    selections,
    service_levels,
    site_study,
    siting,
)
from wardlens.sources import inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_cleaning_needs_no_shuffle(spark, city_dir, plan_of):
    assert "Exchange" not in plan_of(selections.clean_rows(spark, city_dir))


def test_report_prunes_columns_and_pushes_down_year_filter(spark, city_dir, plan_of):
    plan = plan_of(reports.share_by_borough(spark, city_dir))
    assert (
        "ReadSchema: struct<created_date:timestamp_ntz,complaint_type:string,borough:string>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_date,2024.*LessThan\(created_date,2025",
        plan,
    )
    assert "Window" not in plan


def test_radius_filter_pushes_down_bounding_box(spark, city_dir, plan_of):
    plan = plan_of(site_study.within_radius(spark, city_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(latitude,40\..*LessThanOrEqual\(longitude,-7[34]\.",
        plan,
    )
    assert "Exchange" not in plan


def test_archived_year_uses_partition_pruning(spark, city_dir, plan_of):
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2022",
        plan_of(exports.archived_year(spark, city_dir)),
    )


def test_download_bodies_are_scanned_once(spark, city_dir, plan_of):
    plan = plan_of(downloads.parse_records(inputs.downloads(spark, city_dir)))
    assert (
        len(re.findall(r"ReadSchema: .*body:string", plan))
        == len(re.findall(r"\) Exchange", plan))
        == 1
    )


def test_site_demand_uses_broadcast_join_and_single_shuffle(spark, city_dir, plan_of):
    plan = plan_of(siting.site_demand_by_year(spark, city_dir))
    assert "BroadcastHashJoin" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_versions_are_partially_deduplicated_before_shuffle(spark, city_dir, plan_of):
    plan = plan_of(
        versions.get_latest_versions(inputs.updates(spark, city_dir), ["updated_at"])
    )
    assert "row_number(), 1, Partial" in plan


@pytest.mark.usefixtures("large_scale_joins")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_key_is_split_even_with_duplicate_rows(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    facts = spark.range(0, 6000, 1, 32).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 9 > 0 THEN id END AS key"
    )
    lookup = spark.range(8000).selectExpr("int(id % 4000) AS key", "id AS value")
    joined_df = joins.lookup_join(facts, lookup, ["key"], how)
    expected = facts.join(lookup, "key", how).collect()
    assert_same_rows(joined_df, expected)
    assert max_partition_rows(joined_df) < len(expected) / 4


@pytest.mark.usefixtures("large_scale_joins")
def test_global_rank_is_distributed_across_partitions(spark):
    ranked_df = ranking.with_global_rank(spark.range(1000), [desc("id")])
    assert_same_rows(ranked_df, [(row_id, 1000 - row_id) for row_id in range(1000)])
    assert max_partition_rows(ranked_df) < 250


@pytest.mark.usefixtures("large_scale_joins")
def test_sort_splits_skewed_timestamp_across_partitions(spark):
    df = spark.range(0, 4000, 1, 16).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS created_date"
    )
    assert max_partition_rows(cleaning.newest_first(df).checkpoint()) <= 1000


@pytest.mark.usefixtures("large_scale_joins")
@pytest.mark.parametrize(
    "job", [reports.share_by_zip, service_levels.repeat_after_closure]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, awkward_dir, job):
    result = job(spark, awkward_dir)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected)
