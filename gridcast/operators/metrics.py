"""Forecast accuracy metrics, computed per series in one aggregation.

Metric names follow the usual definitions: ``mae``, ``rmse``, ``r2``
(1 - SSE/SST; for constant actuals 1 when perfect, else 0), ``smape``
(0-200, every row counts) and the scaled errors ``rmae`` and ``mase``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("mae", "rmse", "r2", "smape", "rmae", "mase")
SMAPE_EPS = 1e-12


def metric_columns(actual: str = "actual", prediction: str = "prediction") -> dict[str, Column]:
    """Aggregate expressions for the point metrics."""
    y, p = F.col(actual), F.col(prediction)
    e = y - p
    sse = F.sum(e * e)
    sst = F.var_pop(y) * F.count(F.lit(1))
    r2 = F.when(sst > 0, 1 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return {
        "n": F.count(F.lit(1)),
        "mae": F.avg(F.abs(e)),
        "rmse": F.sqrt(F.avg(e * e)),
        "r2": r2,
        "smape": 100 * F.avg(2 * F.abs(e) / (F.abs(y) + F.abs(p) + F.lit(SMAPE_EPS))),
    }


def accuracy_metrics(
    pred: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    prediction: str = "prediction",
    metrics: Sequence[str] = ("mae", "rmse", "r2", "smape"),
) -> DataFrame:
    """One row per series key: ``n`` and the requested metrics."""
    cols = metric_columns(actual, prediction)
    unknown = [m for m in metrics if m not in cols]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; supported: {sorted(cols)}")
    return pred.groupBy(*keys).agg(cols["n"].alias("n"), *[cols[m].alias(m) for m in metrics])


def seasonal_scale(
    rows: DataFrame, keys: Sequence[str], ts: str, actual: str, period: int
) -> DataFrame:
    """Per key: mean ``|y[t] - y[t - period rows]|`` over rows with such a row, and the row count.

    Returns ``(*keys, __rows, __scale)``; the scale is null when there are
    at most ``period`` rows or it is 0.
    """
    if period < 1:
        raise ValueError("period must be at least 1")
    w = Window.partitionBy(*keys).orderBy(ts)
    diff = F.abs(F.col(actual) - F.lag(actual, period).over(w))
    staged = rows.select(*keys, diff.alias("__d"))
    agg = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), F.avg("__d").alias("__scale"))
    return agg.withColumn(
        "__scale", F.when((F.col("__rows") > period) & (F.col("__scale") != 0), F.col("__scale"))
    )


def scaled_errors(
    pred: DataFrame,
    train_rows: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    actual: str = "actual",
    prediction: str = "prediction",
    period: int = 168,
) -> DataFrame:
    """Per key: MAE, ``rmae`` (scaled inside the evaluated split) and ``mase`` (scaled by training).

    ``pred`` holds the evaluated split's rows with actual and prediction;
    ``train_rows`` the training split's actuals.  An undefined ratio is null.
    """
    mae = pred.groupBy(*keys).agg(F.avg(F.abs(F.col(actual) - F.col(prediction))).alias("mae"))
    inside = seasonal_scale(pred, keys, ts, actual, period).select(*keys, F.col("__scale").alias("__in"))
    train = seasonal_scale(train_rows, keys, ts, actual, period).select(*keys, F.col("__scale").alias("__tr"))
    out = mae.join(inside, list(keys), "left").join(train, list(keys), "left")
    return out.select(
        *keys,
        "mae",
        F.try_divide(F.col("mae"), F.col("__in")).alias("rmae"),
        F.try_divide(F.col("mae"), F.col("__tr")).alias("mase"),
    )


def scaled_errors_by_split(
    rows: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    split: str = "split",
    actual: str = "actual",
    prediction: str = "prediction",
    evaluated: str = "val",
    period: int = 168,
) -> DataFrame:
    """Per key: MAE of the ``evaluated`` split, ``rmae`` and ``mase``, in one pass.

    ``rows`` holds every row with its split; predictions are read on the
    evaluated split only.  The seasonal difference is taken within each
    split (a window per key and split, which reuses the key partitioning),
    then one aggregation per key yields every ratio; no join is needed.
    """
    if period < 1:
        raise ValueError("period must be at least 1")
    w = Window.partitionBy(*keys, split).orderBy(ts)
    d = F.abs(F.col(actual) - F.lag(actual, period).over(w))
    staged = rows.select(*keys, split, actual, prediction, d.alias("__d"))
    ev = F.col(split) == evaluated
    tr = F.col(split) == "train"
    agg = staged.groupBy(*keys).agg(
        F.avg(F.when(ev, F.abs(F.col(actual) - F.col(prediction)))).alias("mae"),
        F.count_if(ev).alias("__n_ev"),
        F.avg(F.when(ev, F.col("__d"))).alias("__d_ev"),
        F.count_if(tr).alias("__n_tr"),
        F.avg(F.when(tr, F.col("__d"))).alias("__d_tr"),
    ).where(F.col("__n_ev") > 0)
    rmae = F.when((F.col("__n_ev") > period) & (F.col("__d_ev") != 0), F.col("mae") / F.col("__d_ev"))
    mase = F.when((F.col("__n_tr") > period) & (F.col("__d_tr") != 0), F.col("mae") / F.col("__d_tr"))
    return agg.select(*keys, "mae", rmae.alias("rmae"), mase.alias("mase"))


def error_difference_test(rows: DataFrame, keys: Sequence[str], ts: str, a: str, b: str, horizon: int = 24) -> DataFrame:
    """Whether forecast ``a`` beats ``b`` by more than chance, per series (Diebold-Mariano test).

    ``rows`` has ``actual`` and both predictions.  The difference of the
    absolute errors is divided by a standard error that allows for correlation
    over ``horizon`` - 1 rows.  Returns ``n``, ``mean_difference`` (negative
    when ``a`` is closer), ``statistic`` (null for short or constant series)
    and ``better``: ``a``, ``b`` or ``neither``.
    """
    known = rows.where(F.col("actual").isNotNull() & F.col(a).isNotNull() & F.col(b).isNotNull())
    d = known.select(*keys, ts, (F.abs(F.col("actual") - F.col(a)) - F.abs(F.col("actual") - F.col(b))).alias("d"))
    centred = d.withColumn("x", F.col("d") - F.avg("d").over(Window.partitionBy(*keys)))
    order = Window.partitionBy(*keys).orderBy(ts)
    products = [(F.col("x") * F.lag("x", k).over(order)).alias(f"p{k}") for k in range(1, horizon)]
    sums = centred.select(*keys, "d", "x", *products).groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("d").alias("mean_difference"),
        (F.min("d") == F.max("d")).alias("constant"),
        F.sum(F.col("x") * F.col("x")).alias("s0"),
        *[F.coalesce(F.sum(f"p{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(1, horizon)],
    )
    total = F.col("s0")
    for k in range(1, horizon):
        total = total + 2 * (1 - k / horizon) * F.col(f"s{k}")
    error = F.when((F.col("n") > horizon) & ~F.col("constant") & (total > 0), F.sqrt(total) / F.col("n"))
    tested = sums.select(*keys, "n", "mean_difference", (F.col("mean_difference") / error).alias("statistic"))
    better = F.when(F.col("statistic") < -1.96, a).when(F.col("statistic") > 1.96, b).otherwise("neither")
    return tested.withColumn("better", better)
