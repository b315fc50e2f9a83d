"""Predict a request's complaint type from its descriptor and agency.

The baseline prediction is the descriptor's most frequent type. Ambiguous descriptors vary in meaning by agency, and
types get renamed, so the agency's most frequent recent type may override it. The override is selected with the last
training year held out, must beat the baseline in that year, and must lead significantly across all recent years.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    min_by,
    sqrt,
    struct,
    trim,
    when,
)

from wardlens.functions.numbers import sum_if
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import global_aggregate
from wardlens.workspace import materialize

# Labels treated as a missing type after trimming and lower-casing.
PLACEHOLDER_TYPES = ("", "n/a")

# Minimum lead for an override, in standard deviations of the difference between the two counts.
_MIN_WINNING_MARGIN = 2.0


class TypePredictionTables(NamedTuple):
    """Lookup tables from ``key`` to ``guess``, ordered from most specific to the global fallback."""

    by_descriptor_and_agency: DataFrame
    by_descriptor: DataFrame
    by_agency: DataFrame
    commonest: DataFrame


def with_known_type(requests: DataFrame) -> DataFrame:
    """Add ``known_type``: the trimmed, lower-cased complaint type, or null for a placeholder."""
    label = lower(trim("complaint_type"))
    return requests.withColumn(
        "known_type", when(~label.isin(*PLACEHOLDER_TYPES), label)
    )


def fit(
    training: DataFrame, is_recent: Column, is_holdout: Column
) -> TypePredictionTables:
    """Fit the lookup tables in one scan of requests with a ``known_type``. The holdout is the latest recent rows."""
    counts = materialize(
        training.groupBy("descriptor", "agency", "known_type").agg(
            count("*").alias("rows"),
            count_if(is_recent & ~is_holdout).alias("recent"),
            count_if(is_holdout).alias("held_back"),
        )
    )
    by_descriptor = materialize(_get_most_frequent_type(counts, array("descriptor")))
    is_baseline = col("known_type") == col("guess")
    type_stats = struct("known_type", "recent", "held_back")
    candidates = (
        counts.withColumn("key", array("descriptor"))
        .join(by_descriptor, "key")
        .groupBy(array("descriptor", "agency").alias("key"))
        .agg(
            min_by(type_stats, struct(-col("recent"), "known_type")).alias(
                "challenger"
            ),
            sum_if(is_baseline, "recent").alias("recent"),
            sum_if(is_baseline, "held_back").alias("held_back"),
        )
    )
    challenger, baseline_recent, baseline_holdout = map(
        col, ("challenger", "recent", "held_back")
    )
    challenger_total = challenger["recent"] + challenger["held_back"]
    baseline_total = baseline_recent + baseline_holdout
    beats_baseline = (challenger["recent"] > baseline_recent) & (
        challenger["held_back"] > baseline_holdout
    )
    is_significant = challenger_total - baseline_total >= _MIN_WINNING_MARGIN * sqrt(
        challenger_total + baseline_total
    )
    overrides = candidates.filter(beats_baseline & is_significant).select(
        "key", challenger["known_type"].alias("guess")
    )
    return TypePredictionTables(
        by_descriptor_and_agency=materialize(overrides),
        by_descriptor=by_descriptor,
        by_agency=_get_most_frequent_type(counts, array("agency")),
        commonest=_get_most_frequent_type(counts, lit("all")),
    )


def predict(model: TypePredictionTables, requests: DataFrame) -> DataFrame:
    """Add ``predicted_type``, which is null only if the training data was empty."""
    lookups = (
        (model.by_descriptor_and_agency, array("descriptor", "agency")),
        (model.by_descriptor, array("descriptor")),
        (model.by_agency, array("agency")),
    )
    scored = requests
    for rank, (lookup, join_key) in enumerate(lookups):
        scored = lookup_join(
            scored.withColumn("key", join_key),
            lookup.toDF("key", f"guess_{rank}"),
            ["key"],
            "left",
        )
    prediction = coalesce(
        *[f"guess_{rank}" for rank in range(len(lookups))],
        global_aggregate(model.commonest, F.min("guess")),
    )
    return scored.select(*requests.columns, prediction.alias("predicted_type"))


def _get_most_frequent_type(counts: DataFrame, key: Column) -> DataFrame:
    totals = counts.groupBy(key.alias("key"), "known_type").agg(
        F.sum("rows").alias("rows")
    )
    return totals.groupBy("key").agg(
        min_by("known_type", struct(-col("rows"), "known_type")).alias("guess")
    )
