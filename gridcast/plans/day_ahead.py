"""Day-ahead forecasting: all hours of a day from what is known at its midnight.

Every market feature of a row comes from hours before the row's origin, the midnight that starts its
day, so the 24 steps of a day share one state of knowledge.  Only the calendar looks ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.time import ts_literal
from gridcast.operators import features as fx
from gridcast.operators import models, selection
from gridcast.plans import market, training
from gridcast.plans.features import COUNTRY, holiday_days, with_country
from gridcast.session import new_output_dir, use_utc
from gridcast.sources.store import write_and_read

KEYS = ["area_code"]
TARGET = "price_eur_mwh"
#: Same hour of the seven days before.
DAY_LAGS = tuple(24 * d for d in range(1, 8))
STATE_WINDOWS = (24, 168)
COVARIATES = ("load_mw", "wind_mw", "solar_mw")
#: Share of the training hours, the latest, that decides the number of trees.
WATCHED_SHARE = 0.15


def origin_features(clean: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with their ``origin``, ``step`` and the market features known at the origin, and these features' names."""
    series = fx.series_window(KEYS, "ts")
    state = {
        "last_price": F.lag(TARGET, 1).over(series),
        **{f"mean_{n}": F.avg(TARGET).over(series.rowsBetween(-n, -1)) for n in STATE_WINDOWS},
        **{f"std_{n}": F.stddev_samp(TARGET).over(series.rowsBetween(-n, -1)) for n in STATE_WINDOWS},
        **{f"{c}_mean_24": F.avg(c).over(series.rowsBetween(-24, -1)) for c in COVARIATES},
    }
    lags = {f"hour_{n}_before": F.lag(TARGET, n).over(series) for n in DAY_LAGS}
    origin = F.date_trunc("day", F.col("ts")).cast("timestamp_ntz")
    staged = clean.select("*", origin.alias("origin"), *[c.alias(name) for name, c in {**state, **lags}.items()])
    # The state before the day's first row is what midnight knows; later rows of the day take it over.
    day = Window.partitionBy(*KEYS, "origin").orderBy("ts")
    known = staged.withColumns({name: F.first(name).over(day) for name in state})
    same_hour = sum((F.col(name) for name in lags), F.lit(0.0)) / len(lags)
    return known.select("*", (F.hour("ts") + 1).alias("step"), same_hour.alias("same_hour_mean")), [*state, *lags, "same_hour_mean"]


def forecast_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Cleaned rows with ``split``, ``origin``, ``step`` and all features, and the features' names."""
    rows, names = origin_features(market.clean_market_table(use_utc(spark), data_dir))
    dated = fx.calendar_features(with_country(spark, data_dir, rows), holiday_days(spark, data_dir), key=COUNTRY)
    calendar = ["hour", "day_of_week", "month", "is_holiday", "is_workday"]
    split = selection.label_splits(dated, training.TRAIN_END, training.VAL_END)
    return split.select("area_code", "ts", "split", "origin", "step", TARGET, *calendar, *names), [*calendar, *names]


def fit_day_ahead(rows: DataFrame, feats: list[str]) -> models.PipelineModel:
    """Regressor fitted on complete training rows; the latest of them only decide the number of trees."""
    train = rows.where((F.col("split") == "train") & F.col(f"hour_{DAY_LAGS[-1]}_before").isNotNull())
    if train.isEmpty():
        raise training.EmptyTrainingData("no training rows to fit on")
    hour = F.unix_seconds(F.col("ts").cast("timestamp"))
    cut = train.agg(F.percentile(hour, 1 - WATCHED_SHARE)).first()[0]
    return models.fit_regressor(train.where(hour <= cut), feats, TARGET, watch=train.where(hour > cut))


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, model_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Forecast each validation day whole at its midnight and set the prices beside it.

    Uses the saved model at ``model_path``, or fits one and saves it under
    ``<out>/model``.  Hours with less than a week of prices before them have no
    prediction.  The forecasts are stored with their origin.
    """
    out = out_dir or new_output_dir(use_utc(spark), "day_ahead_forecast")
    frame, feats = forecast_rows(spark, data_dir)
    rows = write_and_read(frame.where(F.col("ts") < ts_literal(training.VAL_END)), f"{out}/rows")
    if model_path is None:
        model_path = models.save_model(fit_day_ahead(rows, feats), f"{out}/model")
    scored = models.predict(models.load_model(model_path), rows.where(F.col("split") == "val"))
    known = F.col(f"hour_{DAY_LAGS[-1]}_before").isNotNull()
    forecasts = scored.select(
        "area_code", "ts", "origin", "step", F.col(TARGET).alias("actual"), F.when(known, F.col("prediction")).alias("prediction")
    )
    return write_and_read(forecasts, f"{out}/forecasts", KEYS)
