"""Exact row numbers within groups, with large groups spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def number_rows(rows: DataFrame, keys: Sequence[str], by: str, ties: Sequence[str | Column] = (), name: str = "rank") -> DataFrame:
    """``rows`` with their number (from 1) within ``keys`` by rising ``by``, then ``ties``.

    Each group is cut into ranges of ``by`` at its approximate quantiles; rows are numbered within
    their range, behind the counts of the lower ranges, so no task sorts a whole group.  ``by`` is not
    null.  ``rows`` are read three times and best come from a stored table.
    """
    cuts = rows.groupBy(*keys).agg(F.percentile_approx(by, [i / BUCKETS for i in range(1, BUCKETS)], 1000).alias("__cuts"))
    ranged = rows.join(cuts, list(keys)).withColumn("__range", F.size(F.filter("__cuts", lambda c: c < F.col(by)))).drop("__cuts")
    lower = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*keys, "__range").count().select(*keys, "__range", F.coalesce(F.sum("count").over(lower), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*keys, "__range").orderBy(by, *ties)
    numbered = ranged.join(before, [*keys, "__range"]).withColumn(name, (F.col("__before") + F.row_number().over(within)).cast("int"))
    return numbered.select(*rows.columns, name)
