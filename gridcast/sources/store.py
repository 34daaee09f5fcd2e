"""Writing job outputs as Parquet tables and reading them back.

Writes never replace existing data: every table goes to a folder that the
run creates (``errorifexists``), so a retried or concurrent run cannot
destroy another run's output.  Reads pass the written schema, so an empty
table reads back as an empty frame with the right columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read the table at ``path`` written from ``like``, in ``like``'s column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    write_table(df, path, partition_by)
    return read_back(df.sparkSession, path, df)
