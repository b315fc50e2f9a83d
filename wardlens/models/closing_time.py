"""Predict how many days a request will take to close.

The median minimises absolute error, so the model is a table of medians for increasingly fine-grained groups of
requests. Each group's median is shrunk towards the coarser level's prediction, with more shrinkage for smaller groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    percentile,
    posexplode,
    when,
)

from wardlens.functions.times import days_between
from wardlens.operators.joins import lookup_join, estimate_total_bytes
from wardlens.operators.lifecycle import filter_valid_closures
from wardlens.operators.ranking import global_aggregate
from wardlens.workspace import materialize

# From coarsest to finest: the grouping columns, and the group size at which the group's median gets 50% weight.
LEVELS = (
    (("agency",), 0),
    (("complaint_type",), 0),
    (("complaint_type", "descriptor"), 15),
    (("complaint_type", "descriptor", "borough"), 40),
)

_ALL_REQUESTS = -1


def with_actual_days(requests_df: DataFrame, max_days: int = 365) -> DataFrame:
    """Return valid closures with ``actual_days`` added, dropping those over ``max_days`` as administrative closures."""
    closed_df = filter_valid_closures(requests_df).withColumn(
        "actual_days", days_between("created_date", "closed_date")
    )
    return closed_df.filter(col("actual_days") <= max_days)


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model by computing the ``size`` and exact ``median`` of each ``group`` at each ``level``.

    Medians are computed from frequency counts of whole days, which bounds each group's state to one entry per day.
    """
    feature_cols = list(
        dict.fromkeys(col_name for group_cols, _ in LEVELS for col_name in group_cols)
    )
    group_keys = array(array(), *[_group_key(group_cols) for group_cols, _ in LEVELS])
    return materialize(
        training_df.groupBy(*feature_cols, "actual_days")
        .count()
        .select(
            posexplode(group_keys).alias("position", "group"), "actual_days", "count"
        )
        .filter(col("group").isNotNull())
        .groupBy((col("position") + _ALL_REQUESTS).alias("level"), "group")
        .agg(
            F.sum("count").alias("size"),
            percentile("actual_days", 0.5, col("count")).alias("median"),
        )
    )


def predict(model_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Add ``predicted_days``. Missing and unseen values fall back to coarser groups, and an empty model predicts 0."""
    global_median = global_aggregate(
        model_df.filter(col("level") == _ALL_REQUESTS),
        coalesce(F.max("median"), lit(0.0)),
    )
    scored_df = requests_df.withColumn("predicted_days", global_median)
    prediction = col("predicted_days")
    model_bytes = estimate_total_bytes(model_df)
    for level, (group_cols, smoothing) in enumerate(LEVELS):
        medians_df = model_df.filter(col("level") == level).select(
            "group", "size", "median"
        )
        weight = col("size") / (col("size") + smoothing)
        scored_df = (
            lookup_join(
                scored_df.withColumn("group", _group_key(group_cols)),
                medians_df,
                ["group"],
                "left",
                model_bytes,
            )
            .withColumn(
                "predicted_days",
                coalesce(
                    prediction * (1 - weight) + col("median") * weight, prediction
                ),
            )
            .drop(*medians_df.columns)
        )
    return scored_df


def _group_key(group_cols: tuple[str, ...]) -> Column:
    """Return the values of ``group_cols`` as an array, or null if the first column is null."""
    return when(col(group_cols[0]).isNotNull(), array(*group_cols))
