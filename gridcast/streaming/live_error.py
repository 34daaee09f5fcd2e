"""Error of served forecasts per area and day, corrected as prices and requests keep arriving."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.functions.time import parse_instant
from gridcast.operators import models, scoring
from gridcast.operators.series import price_rows_on_grid
from gridcast.sources.latest_table import LatestRowTable
from gridcast.streaming.common import file_stream, start_batches
from gridcast.streaming.prices import PRICE_COLUMNS, price_table
from gridcast.streaming.scoring import REQUEST_COLUMNS, received_table

FORECAST_COLUMNS = "request_id bigint, row_no int, area_code string, hour timestamp_ntz, prediction double, seq bigint"
ERROR_COLUMNS = "area_code string, day date, forecasts bigint, mean_actual double, mae double, seq bigint"


def forecast_table(path: str) -> LatestRowTable:
    """Latest verdict per dated request row: its prediction, null while the row is rejected."""
    return LatestRowTable(
        path, StructType.fromDDL(FORECAST_COLUMNS), ["request_id", "row_no"], ["seq"], "date_format(hour, 'yyyy-MM')"
    )


def error_table(path: str) -> LatestRowTable:
    """Latest computation per area and day; days without a scored forecast hold zero forecasts."""
    return LatestRowTable(path, StructType.fromDDL(ERROR_COLUMNS), ["area_code", "day"], ["seq"])


def dated_forecasts(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """``(request_id, row_no, area_code, hour, prediction)`` of rows whose body has a readable timestamp.

    The hour is the whole hour, UTC, that contains the timestamp; the
    prediction is null for rows that validation rejects.
    """
    checked = scoring.validate_feature_rows(requests)
    stamp = parse_instant(F.try_variant_get(F.col("__m")["timestamp"], "$", "string"))
    hours = checked.select("request_id", "row_no", "area_code", F.date_trunc("hour", stamp).cast("timestamp_ntz").alias("hour"))
    feats = models.model_features(model) or list(scoring.MODEL_FEATURES)
    scored = models.predict(model, scoring.feature_values(checked, feats)).select("request_id", "row_no", "prediction")
    return hours.where("hour IS NOT NULL").join(scored, ["request_id", "row_no"], "left")


def daily_errors(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """``(area_code, day, forecasts, mean_actual, mae)`` of forecasts whose hour has a known price."""
    actual = prices.where("price_eur_mwh IS NOT NULL").select("area_code", F.col("delivery_start").alias("hour"), "price_eur_mwh")
    pairs = forecasts.where("prediction IS NOT NULL").join(actual, ["area_code", "hour"])
    return pairs.groupBy("area_code", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("price_eur_mwh").alias("mean_actual"),
        F.avg(F.abs(F.col("prediction") - F.col("price_eur_mwh"))).alias("mae"),
    )


def start_error_stream(
    spark: SparkSession,
    model: PipelineModel,
    requests_dir: str,
    prices_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the error table current while request files and price files land.

    Both feeds are read by one query, so a micro-batch never computes an error
    from half of what it brought.  It merges new prices and re-scores the
    requests it touched, then computes anew every area and day that either
    changed; only the months of those days are read.  A price or a request that
    comes late, however late, thereby corrects its day, and a replayed micro-batch
    repeats what it did.
    """
    received = received_table(f"{table_dir}/received")
    forecasts, prices = forecast_table(f"{table_dir}/forecasts"), price_table(f"{table_dir}/prices")
    errors = error_table(f"{table_dir}/errors")
    requests_in = file_stream(spark, requests_dir, StructType.fromDDL(REQUEST_COLUMNS), max_files_per_trigger)
    prices_in = file_stream(spark, prices_dir, StructType.fromDDL(PRICE_COLUMNS), max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seq = F.lit(batch_id).cast("bigint").alias("seq")
        batch.persist()
        try:
            new_prices = price_rows_on_grid(batch.where("delivery_start IS NOT NULL"))
            prices.append(new_prices, batch_id)
            new_rows = batch.where("request_id IS NOT NULL")
            received.append(new_rows, batch_id)
            requests = received.read(spark).join(new_rows.select("request_id").distinct(), "request_id", "left_semi")
            forecasts.append(dated_forecasts(model, requests).select("*", seq), batch_id)
            rescored = forecasts.batch(spark, batch_id).select("area_code", F.to_date("hour").alias("day"))
            days = rescored.unionByName(new_prices.select("area_code", F.to_date("delivery_start").alias("day"))).distinct()
            days.persist()
            months = [r[0] for r in days.select(F.date_format("day", "yyyy-MM")).distinct().collect()]
            served = forecasts.read(spark, parts=months).withColumn("day", F.to_date("hour")).join(days, ["area_code", "day"], "left_semi")
            now = days.join(daily_errors(served, prices.read(spark, parts=months)), ["area_code", "day"], "left")
            errors.append(now.withColumn("forecasts", F.coalesce("forecasts", F.lit(0))).select("*", seq), batch_id)
            days.unpersist()
        finally:
            batch.unpersist()

    both = requests_in.unionByName(prices_in, allowMissingColumns=True)
    return start_batches(both, merge, checkpoint_dir, available_now, "live_forecast_error")


def current_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(area_code, day, forecasts, mean_actual, mae)`` of days with a forecast that met its price."""
    return error_table(f"{table_dir}/errors").read(spark).where("forecasts > 0").drop("seq")
