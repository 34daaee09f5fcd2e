"""Small builders for hand-made series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2024, 1, 1)


def hours(n: int, start: dt.datetime = T0, step_hours: int = 1) -> list[dt.datetime]:
    return [start + dt.timedelta(hours=i * step_hours) for i in range(n)]


def series(spark: SparkSession, values, start: dt.datetime = T0, area: str = "A", col: str = "y", drop=()) -> DataFrame:
    rows = [(area, t, None if v is None else float(v)) for i, (t, v) in enumerate(zip(hours(len(values), start), values)) if i not in drop]
    return spark.createDataFrame(rows, f"area_code string, ts timestamp_ntz, {col} double")


def column(df: DataFrame, name: str, order: str = "ts") -> list:
    return [r[name] for r in df.orderBy(order).collect()]


def approx(values, digits: int = 6):
    return [None if v is None else round(v, digits) for v in values]
