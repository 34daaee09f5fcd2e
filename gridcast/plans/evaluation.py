"""Forecast evaluation jobs over the cleaned hourly table.

The predictions evaluated by default are the seasonal-naive baseline on the
validation split; every breakdown accepts any frame with ``actual`` and
``prediction`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.time import ts_literal
from gridcast.operators import baselines, metrics, residuals
from gridcast.operators import features as fx
from gridcast.plans import market
from gridcast.plans.features import COUNTRY, holiday_days, with_country
from gridcast.session import use_utc

KEYS = ["area_code"]
TARGET = "price_eur_mwh"
TRAIN_END = "2023-12-31"
VAL_END = "2024-06-30"
SEASON = 168


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(area_code, ts, price_eur_mwh)`` rows of the cleaned hourly table."""
    return market.clean_market_table(use_utc(spark), data_dir).select("area_code", "ts", TARGET)


def naive_forecasts(
    spark: SparkSession,
    data_dir: str,
    train_end: str = TRAIN_END,
    val_end: str = VAL_END,
    season: int = SEASON,
) -> DataFrame:
    return baselines.naive_forecasts(
        price_rows(spark, data_dir), KEYS, "ts", TARGET, train_end, val_end, season
    )


def baseline_persistence(
    spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, val_end: str = VAL_END
) -> DataFrame:
    """Every validation hour forecast with the area's last training price."""
    f = naive_forecasts(spark, data_dir, train_end, val_end)
    return f.select("area_code", "ts", "actual", F.col("persistence").alias("prediction"))


def baseline_seasonal_naive(
    spark: SparkSession,
    data_dir: str,
    train_end: str = TRAIN_END,
    val_end: str = VAL_END,
    season: int = SEASON,
) -> DataFrame:
    """Validation hours forecast by repeating the last training season from the end of training."""
    f = naive_forecasts(spark, data_dir, train_end, val_end, season)
    return f.select("area_code", "ts", "actual", F.col("seasonal_naive").alias("prediction"))


def accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, R squared and sMAPE of the seasonal-naive forecast per area."""
    pred = baseline_seasonal_naive(spark, data_dir)
    return metrics.accuracy_metrics(pred, KEYS).select("area_code", "n", "mae", "rmse", "r2", "smape")


def scaled_error_metrics(spark: SparkSession, data_dir: str, period: int = SEASON) -> DataFrame:
    """Forecast MAE scaled by a seasonal lag's error inside validation (rmae) and training (mase).

    One pass over the cleaned series: forecasts, split differences and all
    ratios come from the same per-area window and aggregation.
    """
    frame = baselines.naive_frame(price_rows(spark, data_dir), KEYS, "ts", TARGET, TRAIN_END, VAL_END, SEASON)
    rows = frame.withColumnRenamed("seasonal_naive", "prediction")
    return metrics.scaled_errors_by_split(rows, KEYS, period=period).select("area_code", "mae", "rmae", "mase")


def with_calendar(spark: SparkSession, data_dir: str, pred: DataFrame) -> DataFrame:
    """Prediction rows with the calendar columns of their hour."""
    return fx.calendar_features(with_country(spark, data_dir, pred), holiday_days(spark, data_dir), key=COUNTRY).drop(COUNTRY)


def residual_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute residual and count by hour, weekday, month and holiday flag."""
    pred = with_calendar(spark, data_dir, baseline_seasonal_naive(spark, data_dir))
    return residuals.residual_by_category(pred, KEYS).select(
        "area_code", "grouping", "category", "mean_abs_residual", "count"
    )


def residual_by_quantile(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Mean absolute residual by quantile bins of the actual price."""
    pred = baseline_seasonal_naive(spark, data_dir)
    return residuals.residual_by_quantile(pred, KEYS, bins).select(
        "area_code", "bin", "lower_edge", "upper_edge", "mean_abs_residual", "count"
    )


def residual_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute residual when the actual price rose, fell or stayed flat."""
    pred = baseline_seasonal_naive(spark, data_dir)
    return residuals.residual_by_direction(pred, KEYS).select(
        "area_code", "direction", "mean_abs_residual", "count"
    )


def residual_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation hour's residual with its trailing mean and deviation band."""
    pred = baseline_seasonal_naive(spark, data_dir)
    return residuals.residual_band(pred, KEYS).select(
        "area_code", "ts", "residual", "band_mean", "band_std", "lower", "upper"
    )


def forecast_window(spark: SparkSession, data_dir: str, start: str = "2024-03-04 00:00:00") -> DataFrame:
    """Actual against predicted price for the seven days from ``start``; may be empty."""
    pred = baseline_seasonal_naive(spark, data_dir)
    s = ts_literal(start)
    return pred.where((F.col("ts") >= s) & (F.col("ts") < s + F.make_dt_interval(F.lit(7))))


def rolling_origin_backtest(spark: SparkSession, data_dir: str, season: int = SEASON) -> DataFrame:
    """Seasonal-naive backtest from every weekly origin, scored on the following week per area."""
    rows = price_rows(spark, data_dir)
    return baselines.rolling_origin_backtest(rows, KEYS, "ts", TARGET, season).select(
        "area_code", "origin", "n", "mae", "rmse"
    )


# Relative accuracy of the approximate quantiles: rank error below n / ACCURACY.
APPROX_ACCURACY = 10_000


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area the 5th, 50th and 95th percentile of the hourly price, within 0.01% rank error.

    A mergeable quantile sketch per area: partial sketches are built on every
    partition and merged, so no area's prices are ever gathered in one place.
    """
    prices = market.price_grid(use_utc(spark), data_dir).where(F.col(TARGET).isNotNull())
    q = F.percentile_approx(TARGET, [0.05, 0.5, 0.95], APPROX_ACCURACY)
    return prices.groupBy("area_code").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "area_code",
        "n",
        F.col("__q")[0].alias("p05"),
        F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p95"),
    )


def approx_residual_quantile_edges(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Approximate inner quantile edges of the residual per area, for very long series."""
    pred = baseline_seasonal_naive(spark, data_dir)
    qs = [j / bins for j in range(1, bins)]
    r = F.col("actual") - F.col("prediction")
    sketch = pred.groupBy("area_code").agg(F.percentile_approx(r, qs, APPROX_ACCURACY).alias("__q"))
    return sketch.select("area_code", F.posexplode("__q").alias("__j", "edge")).select(
        "area_code", (F.col("__j") + 1).cast("int").alias("j"), "edge"
    )


def forecast_significance(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Per area, whether the seasonal-naive forecast beats persistence by more than chance."""
    f = naive_forecasts(spark, data_dir)
    return metrics.error_difference_test(f, KEYS, "ts", "seasonal_naive", "persistence", horizon)
