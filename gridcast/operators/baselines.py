"""Naive forecasters evaluated from the end of training, and a rolling-origin backtest.

Both baselines are computed inside one window per series: no join back to
the training rows and no second shuffle.  Forecasts start at the end of
training and never see later actuals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.time import ts_literal

SPLITS = ("train", "val", "test")


def split_label(ts: str | Column, train_end: str, val_end: str) -> Column:
    """``train`` before ``train_end``, ``val`` up to before ``val_end``, ``test`` after.

    Bounds are UTC midnights, so the ``train_end`` day is validation and the
    ``val_end`` day is test.
    """
    if not (val_end > train_end):
        raise ValueError(f"val_end {val_end} must be after train_end {train_end}")
    t = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.when(t < ts_literal(train_end), F.lit("train"))
        .when(t < ts_literal(val_end), F.lit("val"))
        .otherwise(F.lit("test"))
    )


def naive_forecasts(
    series: DataFrame,
    keys: Sequence[str],
    ts: str,
    target: str,
    train_end: str,
    val_end: str,
    season: int = 168,
) -> DataFrame:
    """Persistence and seasonal-naive forecasts for every validation row.

    Returns ``(*keys, ts, actual, persistence, seasonal_naive)``.
    Persistence is the last training value (null without training rows).
    Seasonal naive keeps the last ``min(season, n)`` training values in time
    order and gives validation row ``i`` (from 0) the value ``i mod len``;
    0 when there is no history.
    """
    rows = naive_frame(series, keys, ts, target, train_end, val_end, season)
    return rows.where(F.col("split") == "val").drop("split")


def naive_frame(
    series: DataFrame,
    keys: Sequence[str],
    ts: str,
    target: str,
    train_end: str,
    val_end: str,
    season: int = 168,
) -> DataFrame:
    """Every row with its ``split`` and, on validation rows, both naive forecasts.

    Returns ``(*keys, ts, split, actual, persistence, seasonal_naive)``; the
    forecasts are null outside the validation split.
    """
    if season < 1:
        raise ValueError("season must be at least 1")
    w = Window.partitionBy(*keys).orderBy(ts)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    split = split_label(ts, train_end, val_end)
    staged = series.select(*keys, ts, F.col(target).alias("__y"), split.alias("__split"))
    train_y = F.when(F.col("__split") == "train", F.struct("__y"))
    staged = staged.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.count(train_y).over(whole).alias("__n_train"),
        F.last(train_y, ignorenulls=True).over(whole).alias("__last"),
    )
    # Rows are dealt to the places of a season counted from the end of training, so the last training
    # row of a place is the one that its later rows repeat.
    place = F.pmod(F.col("__rn") - F.col("__n_train") - 1, F.greatest(F.least(F.col("__n_train"), F.lit(season)), F.lit(1)))
    in_place = Window.partitionBy(*keys, "__place").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = staged.withColumn("__place", place)
    is_val = F.col("__split") == "val"
    repeated = F.last(train_y, ignorenulls=True).over(in_place)["__y"]
    seasonal = F.when(F.col("__n_train") > 0, repeated).otherwise(F.lit(0.0))
    return placed.select(
        *keys,
        ts,
        F.col("__split").alias("split"),
        F.col("__y").alias("actual"),
        F.when(is_val, F.col("__last.__y")).alias("persistence"),
        F.when(is_val, seasonal).alias("seasonal_naive"),
    )


def last_season(series: DataFrame, keys: Sequence[str], ts: str, target: str, train_end: str, season: int = 168) -> DataFrame:
    """What a naive forecaster remembers: the last ``season`` training values of each series.

    Returns ``(*keys, place, places, value)``, places numbered from 0 in time order.  A season of one
    value gives persistence.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    kept = series.where(F.col(ts) < ts_literal(train_end)).withColumn("__age", F.row_number().over(newest)).where(F.col("__age") <= season)
    places = F.count(F.lit(1)).over(newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = kept.select(*keys, "__age", places.alias("places"), F.col(target).alias("value"))
    place = (F.col("places") - F.col("__age")).cast("bigint").alias("place")
    return counted.select(*keys, place, "places", "value")


def repeat_season(rows: DataFrame, season: DataFrame, keys: Sequence[str], ts: str, unknown: float | None = None) -> DataFrame:
    """``rows`` with a ``prediction`` that repeats each series' remembered season from its first row on.

    Series without a season are predicted as ``unknown``.
    """
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(ts)) - 1
    lengths = season.groupBy(*keys).agg(F.max("places").alias("__places"))
    placed = rows.withColumn("__i", number).join(lengths, list(keys), "left").withColumn("place", F.col("__i") % F.col("__places"))
    found = placed.join(season.drop("places"), [*keys, "place"], "left")
    value = F.when(F.col("__places").isNotNull(), F.col("value")).otherwise(F.lit(unknown).cast("double"))
    return found.select(*rows.columns, value.alias("prediction"))


def rolling_origin_backtest(
    series: DataFrame, keys: Sequence[str], ts: str, target: str, season: int = 168
) -> DataFrame:
    """Seasonal-naive forecasts from every weekly origin (Monday 00:00 UTC), scored per week.

    Origins run from the first Monday at least ``season`` hours after a
    series' first time to the last Monday with rows after it.  For an origin,
    history is the last ``min(season, n)`` rows before it and forecast rows
    are those in ``[origin, origin + 7 days)``.  Returns ``(*keys, origin, n,
    mae, rmse)``.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    origin = F.date_trunc("week", F.col(ts)).cast("timestamp_ntz")
    staged = series.select(*keys, ts, F.col(target).alias("__y"), origin.alias("origin"))
    staged = staged.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.first(ts).over(upto).alias("__first"),
        (F.lag("origin").over(w).isNull() | (F.lag("origin").over(w) != F.col("origin"))).alias("__start"),
    )
    carried = staged.withColumn("__rn0", F.last(F.when(F.col("__start"), F.col("__rn")), ignorenulls=True).over(upto))
    eligible = carried.where(
        F.col("origin") >= F.col("__first") + F.make_dt_interval(F.lit(0), F.lit(season))
    )
    # A forecast is the row found by its number: the last ``size`` rows before the origin, again and again.
    size = F.least(F.lit(season), F.col("__rn0") - 1)
    source = F.col("__rn0") - size + F.pmod(F.col("__rn") - F.col("__rn0"), size)
    remembered = series.select(*keys, F.row_number().over(w).alias("__source"), F.col(target).alias("__forecast"))
    forecast = eligible.withColumn("__source", source).join(remembered, [*keys, "__source"])
    err = F.col("__y") - F.col("__forecast")
    return (
        forecast.select(*keys, "origin", err.alias("__e"))
        .groupBy(*keys, "origin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs("__e")).alias("mae"),
            F.sqrt(F.avg(F.col("__e") * F.col("__e"))).alias("rmse"),
        )
    )
