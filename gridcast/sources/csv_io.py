"""Headed CSV export and import of hourly series.

Export writes one folder per series key (``area_code=<code>``) with a header
line, times as ISO-8601 UTC text with ``Z``, doubles in Java's shortest
round-trip form and nulls as empty fields.  Import reads the text with an
explicit schema, parses times with or without a zone (zone-less means UTC)
and sets aside lines whose time does not parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.functions.time import parse_instant

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"


def export_series_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ("area_code",), ts: str = "ts") -> None:
    """Write ``df`` as headed CSV, one folder per ``partition_by`` value."""
    out = df.withColumn(ts, F.date_format(F.col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    (
        out.write.mode("errorifexists")
        .partitionBy(*partition_by)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def _text_schema(schema: StructType, ts: str) -> StructType:
    fields = StructType()
    for f in schema.fields:
        fields.add(f.name, "string" if f.name == ts else f.dataType, True)
    return fields


def load_series_csv(
    spark: SparkSession, path: str, schema: StructType, ts: str = "ts"
) -> tuple[DataFrame, DataFrame]:
    """Read headed series CSV with an explicit ``schema``.

    Returns ``(rows, rejected)``: rows whose time parses (zoned text keeps
    its instant, zone-less text is UTC; empty fields are null) and the lines
    whose time does not, with their raw time text.  Partition folders such
    as ``area_code=<code>`` fill that column.
    """
    raw = (
        spark.read.schema(_text_schema(schema, ts))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    parsed = raw.withColumn("__ts", parse_instant(ts))
    rows = parsed.where(F.col("__ts").isNotNull()).withColumn(ts, F.col("__ts")).select(*schema.fieldNames())
    rejected = parsed.where(F.col("__ts").isNull()).select(*[c for c in schema.fieldNames()])
    return rows, rejected
