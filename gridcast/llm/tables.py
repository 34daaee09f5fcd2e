"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.session import new_output_dir
from gridcast.sources.store import write_and_read


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and the
    planner knows the table's real size.
    """
    return write_and_read(df, new_output_dir(df.sparkSession, name))


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise_and_free(df: DataFrame, name: str) -> DataFrame:
    """``materialise``, after which Spark deletes the shuffle files that ``df`` took.

    They else stay until the driver collects its garbage, beside those of the next step.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return materialise(df, name)
    finally:
        conf.set(FREE_SHUFFLES, before)
