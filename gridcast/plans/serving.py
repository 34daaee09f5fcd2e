"""Scoring jobs: validate incoming feature rows and score the valid ones with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import models, scoring
from gridcast.plans import training
from gridcast.session import new_output_dir, use_utc
from gridcast.sources.store import write_table
from gridcast.sources.tables import read_table


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "scoring_requests")


def validate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scoring row checked against the model's features, types and ranges."""
    checked = scoring.validate_feature_rows(scoring_requests(spark, data_dir))
    return checked.select("request_id", "row_no", "errors", "valid")


def score_validated(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """Predictions for the valid rows: ``(request_id, row_no, area_code, prediction)``."""
    feats = models.model_features(model) or list(scoring.MODEL_FEATURES)
    values = scoring.feature_values(validated, feats)
    scored = models.predict(model, values)
    return scored.select("request_id", "row_no", "area_code", "prediction")


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("valid")).select(
        "request_id", "row_no", "area_code", "received_at", "body", "errors"
    )


def score_requests(
    model: PipelineModel | None, requests: DataFrame, out: str
) -> DataFrame:
    """Validate and score ``requests``; rejected rows go to ``out/rejected`` with their errors.

    They are written first, so a missing model does not lose them.
    """
    validated = scoring.validate_feature_rows(requests)
    validated.persist()
    try:
        write_table(rejected_rows(validated), f"{out}/rejected")
        if model is None:
            raise training.EmptyTrainingData("no model to score with: the feature table has no training row")
        write_table(score_validated(model, validated), f"{out}/scored")
    finally:
        validated.unpersist()
    return validated.sparkSession.read.parquet(f"{out}/scored")


def score_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Validate scoring rows, order their features as the model expects, predict each valid row.

    Scores come from the saved model at ``model_path``; without one, the
    regressor is fitted on the feature table, saved and reloaded.
    """
    out = out_dir or new_output_dir(use_utc(spark), "score_batch")
    model = models.load_model(model_path) if model_path else training.fitted_model(spark, data_dir, out)[0]
    return score_requests(model, scoring_requests(spark, data_dir), out)
