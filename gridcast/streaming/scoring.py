"""Scoring requests continuously as they arrive, with the model loaded once."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.operators import models, scoring
from gridcast.sources.latest_table import LatestRowTable
from gridcast.streaming.common import file_stream, start_batches

REQUEST_COLUMNS = "request_id bigint, row_no int, area_code string, received_at timestamp_ntz, body string"
SCORED_COLUMNS = "request_id bigint, row_no int, area_code string, prediction double, seq bigint"
REJECTED_COLUMNS = "request_id bigint, row_no int, area_code string, body string, errors array<string>, seq bigint"


def received_table(path: str) -> LatestRowTable:
    """Every distinct (request_id, row_no) received; copies collapse to one row."""
    return LatestRowTable(path, StructType.fromDDL(REQUEST_COLUMNS), ["request_id", "row_no"], ["received_at", "body"])


def scored_table(path: str) -> LatestRowTable:
    """Latest prediction per row that was valid when it was scored."""
    return LatestRowTable(path, StructType.fromDDL(SCORED_COLUMNS), ["request_id", "row_no"], ["seq"])


def rejected_table(path: str) -> LatestRowTable:
    """Rejected rows with their latest errors; a rejected row never becomes valid again."""
    return LatestRowTable(path, StructType.fromDDL(REJECTED_COLUMNS), ["request_id", "row_no"], ["seq"])


def score_rows(model: PipelineModel, checked: DataFrame) -> DataFrame:
    """Predictions of the valid rows among ``checked``."""
    feats = models.model_features(model) or list(scoring.MODEL_FEATURES)
    return models.predict(model, scoring.feature_values(checked, feats))


def start_scoring_stream(
    spark: SparkSession,
    model: PipelineModel | None,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate and score landed request rows micro-batch by micro-batch.

    A request's rows may span micro-batches, and its size limit depends on
    all of them, so every batch re-checks all received rows of the requests
    it touched and upserts their predictions, or their errors in a table of
    its own; once all rows are in, both equal batch scoring of the whole table.
    Copies and replays collapse on (request_id, row_no).  Without a model only
    rejected rows are recorded.
    """
    received = received_table(f"{table_dir}/received")
    scored, rejected = scored_table(f"{table_dir}/scored"), rejected_table(f"{table_dir}/rejected")
    stream = file_stream(spark, source_dir, StructType.fromDDL(REQUEST_COLUMNS), max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            received.append(batch, batch_id)
            touched = batch.select("request_id").distinct()
            span = touched.agg(F.min("request_id").alias("lo"), F.max("request_id").alias("hi")).first()
            if span["lo"] is None:
                return
            in_span = F.col("request_id").between(F.lit(span["lo"]), F.lit(span["hi"]))
            rows = received.read(batch.sparkSession, in_span).join(touched, "request_id", "left_semi")
            checked = scoring.validate_feature_rows(rows).withColumn("seq", F.lit(batch_id).cast("bigint"))
            rejected.append(checked.where(~F.col("valid")), batch_id)
            if model is not None:
                scored.append(score_rows(model, checked).withColumn("seq", F.lit(batch_id).cast("bigint")), batch_id)
        finally:
            batch.unpersist()

    return start_batches(stream, merge, checkpoint_dir, available_now, "score_requests")


def scored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current predictions of valid rows: ``(request_id, row_no, area_code, prediction)``."""
    rejected = rejected_table(f"{table_dir}/rejected").versions(spark).select("request_id", "row_no")
    current = scored_table(f"{table_dir}/scored").read(spark).join(rejected, ["request_id", "row_no"], "left_anti")
    return current.select("request_id", "row_no", "area_code", "prediction")


def rejected_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current rejected rows with their errors."""
    return rejected_table(f"{table_dir}/rejected").read(spark).drop("seq")
