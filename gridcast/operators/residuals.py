"""Residual breakdowns of a forecast: by category, quantile bin, direction, and a trailing band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CATEGORIES = ("hour", "day_of_week", "month", "is_holiday")
BAND_MAX_WINDOW = 50


def residual_by_category(
    pred: DataFrame,
    keys: Sequence[str],
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Mean absolute residual and count per key, grouping column and category value.

    Each row is expanded once into one (grouping, category) pair per listed
    column that exists, then a single aggregation covers every grouping.
    Categories are text: integers in decimal, booleans as true/false.
    """
    present = [c for c in categories if c in pred.columns]
    if not present:
        return pred.sparkSession.createDataFrame(
            [], ", ".join([f"{k} string" for k in keys] + ["grouping string, category string, mean_abs_residual double, count bigint"])
        )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("g"), F.col(c).cast("string").alias("c")) for c in present]
    )
    resid = F.abs(F.col(actual) - F.col(prediction))
    staged = pred.select(*keys, resid.alias("__r"), F.explode(pairs).alias("__p"))
    return staged.groupBy(*keys, F.col("__p.g").alias("grouping"), F.col("__p.c").alias("category")).agg(
        F.avg("__r").alias("mean_abs_residual"), F.count(F.lit(1)).alias("count")
    )


def residual_by_quantile(
    pred: DataFrame,
    keys: Sequence[str],
    bins: int = 5,
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Mean absolute residual and count per quantile bin of the actual.

    Bins are right-closed intervals between consecutive distinct edges, the
    first also holding the minimum; a constant actual gives no bins and
    ``bins = 0`` disables the breakdown.  Edges come from exact percentiles
    per key, computed as a window over each key's rows, so the rows are
    read once and nothing is joined back.
    """
    schema = ", ".join([f"{k} string" for k in keys]) + (
        ", bin int, lower_edge double, upper_edge double, mean_abs_residual double, count bigint"
    )
    if bins <= 0:
        return pred.sparkSession.createDataFrame([], schema)
    qs = [j / bins for j in range(bins + 1)]
    per_key = Window.partitionBy(*keys)
    edges = F.array_sort(F.array_distinct(F.percentile(F.col(actual), qs).over(per_key)))
    joined = pred.withColumn("__edges", edges).where(F.size("__edges") >= 2)
    below = F.size(F.filter("__edges", lambda e: e < F.col(actual)))
    b = F.greatest(below, F.lit(1))
    staged = joined.select(
        *keys,
        b.cast("int").alias("bin"),
        F.element_at("__edges", b).alias("lower_edge"),
        F.element_at("__edges", b + 1).alias("upper_edge"),
        F.abs(F.col(actual) - F.col(prediction)).alias("__r"),
    )
    return staged.groupBy(*keys, "bin", "lower_edge", "upper_edge").agg(
        F.avg("__r").alias("mean_abs_residual"), F.count(F.lit(1)).alias("count")
    )


def residual_by_direction(
    pred: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Mean absolute residual and count for rising, falling and flat actuals.

    Direction is the sign of the change from the previous row of the same
    key; the first row has none and is left out.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    change = F.col(actual) - F.lag(actual).over(w)
    direction = (
        F.when(change > 0, "rising").when(change < 0, "falling").when(change == 0, "flat")
    )
    staged = pred.select(*keys, direction.alias("direction"), F.abs(F.col(actual) - F.col(prediction)).alias("__r"))
    return (
        staged.where(F.col("direction").isNotNull())
        .groupBy(*keys, "direction")
        .agg(F.avg("__r").alias("mean_abs_residual"), F.count(F.lit(1)).alias("count"))
    )


def residual_band(
    pred: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Residual with a trailing mean and population deviation band per row.

    The window is ``min(max(n // 10, 1), 50)`` rows for a key with ``n``
    rows.  Window frames are fixed, so the last 50 residuals are gathered
    per row and the key's own window is sliced from them.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    whole = Window.partitionBy(*keys)
    r = F.col(actual) - F.col(prediction)
    staged = pred.select(*keys, ts, r.alias("residual")).select(
        "*",
        F.collect_list("residual").over(w.rowsBetween(1 - BAND_MAX_WINDOW, 0)).alias("__last"),
        F.count(F.lit(1)).over(whole).alias("__n"),
    )
    width = F.least(F.greatest(F.floor(F.col("__n") / 10), F.lit(1)), F.lit(BAND_MAX_WINDOW)).cast("int")
    take = F.least(width, F.size("__last"))
    window_vals = F.slice("__last", -take, take)
    k = F.size(window_vals)
    mean = F.aggregate(window_vals, F.lit(0.0), lambda acc, x: acc + x) / k
    staged = staged.select(*keys, ts, "residual", window_vals.alias("__w"), mean.alias("band_mean"))
    var = F.aggregate(
        "__w", F.lit(0.0), lambda acc, x: acc + (x - F.col("band_mean")) * (x - F.col("band_mean"))
    ) / F.size("__w")
    return staged.select(
        *keys,
        ts,
        "residual",
        "band_mean",
        F.sqrt(var).alias("band_std"),
    ).select("*", (F.col("band_mean") - F.col("band_std")).alias("lower"), (F.col("band_mean") + F.col("band_std")).alias("upper"))
