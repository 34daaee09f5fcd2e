"""Drift of feature values between a reference and the latest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 10
LEAST_SHARE = 0.0001
DIGITS = 6


def long_values(rows: DataFrame, keys: Sequence[str], features: Sequence[str], latest: bool) -> DataFrame:
    """``(*keys, feature, latest, value)``, one row per cell, booleans as 0 and 1."""
    types = dict(rows.dtypes)
    cells = [(F.col(c).cast("int") if types[c] == "boolean" else F.col(c)).cast("double").alias(c) for c in features]
    return rows.select(*keys, *cells).unpivot(list(keys), list(features), "feature", "value").withColumn("latest", F.lit(latest))


def stability_index(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, psi)``: population stability index of the latest values against the reference.

    Bins end at the reference's deciles.  Equal values are counted first, and the ranks of
    all columns come from running sums of these counts, so no column is sorted row by row.
    """
    sides = [F.count_if(~F.col("latest")).alias("r"), F.count_if(F.col("latest")).alias("c")]
    counted = values.where(F.col("value").isNotNull()).groupBy(*keys, F.round("value", DIGITS).alias("v")).agg(*sides)
    order = Window.partitionBy(*keys).orderBy("v")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counted.select(
        *keys, "v", "r", "c", F.sum("r").over(order).alias("upto"), F.sum("r").over(whole).alias("n_r"), F.sum("c").over(whole).alias("n_c")
    )
    # The value at rank ceil(j n / 10) is an edge: as many deciles end at or before it as after its predecessors.
    ends = F.least(F.floor(F.col("upto") * BINS / F.col("n_r")), F.lit(BINS - 1))
    before = F.least(F.floor((F.col("upto") - F.col("r")) * BINS / F.col("n_r")), F.lit(BINS - 1))
    edged = ranked.where("n_r > 0 AND n_c > 0").withColumn("edge", (ends > before).cast("int"))
    lower = F.coalesce(F.sum("edge").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = edged.withColumn("bin", lower).groupBy(*keys, "bin").agg(
        *[F.greatest(F.sum(side) / F.first(f"n_{side}"), F.lit(LEAST_SHARE)).alias(side) for side in "rc"]
    )
    return bins.groupBy(*keys).agg(F.sum((F.col("c") - F.col("r")) * F.ln(F.col("c") / F.col("r"))).alias("psi"))


def feature_drift(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts, means and deviations of both sides and their stability index, per key with latest rows."""
    sides = {"reference": ~F.col("latest"), "latest": F.col("latest")}
    known = {side: F.when(own, F.col("value")) for side, own in sides.items()}
    stats = values.groupBy(*keys).agg(
        F.count_if("latest").alias("__latest"),
        *[F.count(v).alias(f"{side}_rows") for side, v in known.items()],
        *[F.avg(v).alias(f"{side}_mean") for side, v in known.items()],
        *[F.stddev_samp(v).alias(f"{side}_std") for side, v in known.items()],
    )
    return stats.where("__latest > 0").drop("__latest").join(stability_index(values, keys), list(keys), "left")
