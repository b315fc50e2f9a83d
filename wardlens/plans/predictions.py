"""Train models on the archive before ``held_out_year`` and return holdout predictions alongside actual values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.functions.times import year_start
from wardlens.models import closing_time, forecast, lot_risk, type_guess
from wardlens.operators.cleaning import normalize_case
from wardlens.settings import Study
from wardlens.sources import inputs

# The archive's last year, excluded from training for all models.
HELD_OUT_YEAR = 2023


def predict_days_to_close(
    spark: SparkSession, data_dir: str, held_out_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict each holdout request's days to close as of its creation, and return it with the actual value."""
    closed_df = closing_time.with_actual_days(
        normalize_case(inputs.history(spark, data_dir))
    )
    is_training = col("created_date") < year_start(held_out_year)
    predictions_df = closing_time.predict(
        closing_time.fit(closed_df.filter(is_training)), closed_df.filter(~is_training)
    )
    return predictions_df.select(
        "unique_key", "created_date", "actual_days", "predicted_days"
    )


def predict_lot_complaints(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    held_out_year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Predict each known building's probability of a complaint of the study's type in ``held_out_year``.

    The scores are used to target maintenance offers.
    """
    return lot_risk.score_lots(
        inputs.history(spark, data_dir), study.kind, held_out_year
    )


def forecast_monthly_demand(
    spark: SparkSession, data_dir: str, held_out_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return forecast and actual request counts for ``held_out_year`` by complaint type and month."""
    return forecast.forecast_year(
        normalize_case(inputs.history(spark, data_dir)), held_out_year
    )


def infer_complaint_type(
    spark: SparkSession,
    data_dir: str,
    held_out_year: int = HELD_OUT_YEAR,
    recent_years: int = 4,
) -> DataFrame:
    """Predict the complaint type of unlabelled requests and, for evaluation, of all others outside the training set."""
    requests_df = type_guess.with_known_type(inputs.history(spark, data_dir))
    created_date = col("created_date")
    is_training = (
        col("known_type").isNotNull()
        & created_date.isNotNull()
        & (created_date < year_start(held_out_year))
    )
    is_recent, is_validation = (
        created_date >= year_start(held_out_year - years) for years in (recent_years, 1)
    )
    model = type_guess.fit(requests_df.filter(is_training), is_recent, is_validation)
    return type_guess.predict(model, requests_df.filter(~is_training)).select(
        "unique_key", "known_type", "predicted_type"
    )
