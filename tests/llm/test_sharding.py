"""Tests that the shuffle preserves all rows, balances shards exactly and samples from the correct distributions."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.tables import read_rows
from wardlens.literals import create_arrow_df
from wardlens.llm import queries
from wardlens.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)

NATIVE = True


def assert_balanced_shards(rows, num_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(index, num_shards) for index in range(len(rows))
    ]


def test_query_preserves_all_documents(spark, corpus_dir):
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_rows(corpus_dir, "documents")
    ]
    result_df = queries.shuffled_shards(spark, corpus_dir)
    assert_balanced_shards(result_df.collect(), 40)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)


def test_edge_cases_round_trip_with_fewer_rows_than_shards(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        (None, None),
        (None, None),
    ]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, rows)).withColumn(
            "shard", lit("old")
        ),
        40,
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_balanced_shards(stored_df.collect(), 40)
    assert_same_rows(stored_df.select("doc_id", "text"), rows)
    assert_conflicting_columns_preserved(stored_df)
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []


@pytest.mark.usefixtures("large_scale_joins")
def test_duplicates_are_spread_evenly_and_shards_span_multiple_tasks(spark):
    sharded_df = shuffle_into_shards(
        spark.range(0, 6001, 1, 16).select(lit("copy").alias("text")), 2
    )
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_balanced_shards(rows, 2)
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_shuffle_is_uniform_and_determined_by_seed(spark):
    source_df = spark.range(0, 20_000, 1, 10)
    baseline, same_seed, other_seed = (
        shuffle_into_shards(source_df, 4, seed, stored=True)
        .toPandas()
        .sort_values("id", ignore_index=True)
        for seed in (1, 1, 2)
    )
    assert baseline.equals(same_seed)
    assert (baseline.shard == other_seed.shard).mean() == pytest.approx(0.25, abs=0.02)
    histogram, *_ = np.histogram2d(
        baseline.id, baseline.shard * 5000 + baseline.slot, bins=20
    )
    assert 250 < ((histogram - 50) ** 2 / 50).sum() < 480


def test_shards_are_recomputed_identically_after_shuffle_output_loss(spark):
    sharded_df = shuffle_into_shards(spark.range(500).repartition(4), 3)
    before = sharded_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(sharded_df, before)


def test_communication_matrix_has_exact_marginals_beyond_32_bits(spark):
    sizes = [
        (source * 2, 5 * 10**9 if source == 7 else source**2 + 1)
        for source in range(300)
    ]
    rows = sorted(
        communication_matrix(
            create_arrow_df(spark, sizes, "source int, count long"), 3, seed=0
        ).collect()
    )
    matrix = np.array([row.counts for row in rows])
    assert [(row.source, sum(row.counts)) for row in rows] == sizes
    assert matrix.min() >= 0
    assert np.ptp(matrix.sum(axis=0)) <= 1


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 7, 16), (3000, 1000, 30), (5, 5, 2), (5, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    sample_col = sample_hypergeometric(
        *[lit(value).cast("long") for value in (population, marked, draws)], col("id")
    )
    observed = dict(
        spark.range(40_000)
        .select(sample_col.alias("drawn"))
        .groupBy("drawn")
        .count()
        .collect()
    )
    for count in range(draws + 1):
        num_combinations = math.comb(marked, count) * math.comb(
            population - marked, draws - count
        )
        expected = 40_000 * num_combinations / math.comb(population, draws)
        assert abs(observed.get(count, 0) - expected) <= 5 * math.sqrt(expected) + (
            2 if num_combinations else 0
        )


def test_raises_when_input_partitioning_changes(spark, tmp_path):
    spark.range(0, 400, 1, 4).write.parquet(f"{tmp_path}/rows")
    session = spark.newSession()
    sharded_df = shuffle_into_shards(
        session.read.parquet(f"{tmp_path}/rows"), 2, stored=True
    )
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    with pytest.raises(Exception, match="partitions changed"):
        sharded_df.collect()
