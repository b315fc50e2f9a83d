"""Predict each building's probability of a complaint in the coming year.

A logistic regression is trained on lot features as of a year ago, with last year's outcomes as labels, and then scores
the current features. Identical examples are aggregated into one weighted row, so fitting stays cheap at scale.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    lit,
    log1p,
    transform,
)

from wardlens.functions.text import contains_text
from wardlens.workspace import materialize

_RECENT_YEARS = 3

# Coefficient lower bounds: even with sparse data, past complaints must raise the score and no other count may lower it.
_MIN_WEIGHTS = (0.05, 0.0, 0.0)


def score_lots(requests: DataFrame, kind: str, year: int) -> DataFrame:
    """Score each lot seen before ``year``, returning its ``past_requests`` of ``kind``, the ``probability`` of one in
    that year, and the actual outcome ``had_request``. Data from ``year`` onwards never affects the probability.
    """
    created_year = F.year("created_date")
    matches_kind = coalesce(contains_text("complaint_type", kind), lit(False))

    def build_features(cutoff_year: int) -> Column:
        is_past = created_year < cutoff_year
        is_recent = is_past & (created_year >= cutoff_year - _RECENT_YEARS)
        return array(
            count_if(is_past & matches_kind),
            count_if(is_recent & matches_kind),
            count_if(is_past & ~matches_kind),
        )

    lots = materialize(
        requests.dropna(subset=["bbl", "created_date"])
        .groupBy("bbl")
        .agg(
            F.min(created_year).alias("first_year"),
            build_features(year - 1).alias("earlier_record"),
            F.max(matches_kind & (created_year == year - 1)).alias("had_earlier"),
            build_features(year).alias("record"),
            F.max(matches_kind & (created_year == year)).alias("had_request"),
        )
        .filter(col("first_year") < year)
    )
    intercept, weights = _fit(lots)
    log_odds = sum(
        (log1p(col("record")[i]) * weight for i, weight in enumerate(weights)),
        lit(intercept),
    )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return lots.select(
        "bbl", col("record")[0].alias("past_requests"), "had_request", probability
    )


def _fit(lots: DataFrame) -> tuple[float, list[float]]:
    """Fit the model on log1p-transformed counts and return its intercept and coefficients."""
    training = lots.groupBy(
        "earlier_record", col("had_earlier").cast("double").alias("label")
    ).count()
    training = materialize(
        training.withColumn(
            "features", array_to_vector(transform("earlier_record", log1p))
        )
    )
    num_lots, classes = training.agg(F.sum("count"), collect_set("label")).first()
    if len(classes) < 2:
        # Fitting needs both classes. Fall back to a smoothed intercept that treats the unseen class as rare.
        log_odds = math.log(2 * (num_lots or 0) + 1)
        return (log_odds if classes == [1.0] else -log_odds), list(_MIN_WEIGHTS)
    model = LogisticRegression(
        weightCol="count",
        regParam=1 / num_lots,
        tol=1e-6,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(_MIN_WEIGHTS), _MIN_WEIGHTS),
    ).fit(training)
    return model.intercept, list(
        map(max, model.coefficients.toArray().tolist(), _MIN_WEIGHTS)
    )
