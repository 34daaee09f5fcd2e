"""Run results: a long table of (run, split, series, metric) values plus run provenance.

Both tables keep the latest record per key (see
:class:`gridcast.sources.latest_table.LatestRowTable`), and results of
different splits are never mixed.  Recording a run again replaces all of its
earlier values, also those of areas that the new recording lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.sources.latest_table import LatestRowTable

RESULT_COLUMNS = (
    "run_id string, split string, area_code string, metric string, value double, recorded_at timestamp_ntz"
)
PROVENANCE_COLUMNS = (
    "run_id string, split string, area_code string, rows bigint, input string, "
    "input_rows bigint, input_digest string, params string, recorded_at timestamp_ntz"
)


def results_table(root: str) -> LatestRowTable:
    """Latest value per (run_id, split, area_code, metric)."""
    return LatestRowTable(
        f"{root}/run_results",
        StructType.fromDDL(RESULT_COLUMNS),
        ["run_id", "split", "area_code", "metric"],
        ["recorded_at"],
    )


def provenance_table(root: str) -> LatestRowTable:
    """Latest row counts and input fingerprint per (run_id, split, area_code, input)."""
    return LatestRowTable(
        f"{root}/run_provenance",
        StructType.fromDDL(PROVENANCE_COLUMNS),
        ["run_id", "split", "area_code", "input"],
        ["recorded_at"],
    )


def long_metrics(wide: DataFrame, run_id: str, split: str, metrics: list[str]) -> DataFrame:
    """Unpivot per-area metric columns into ``(run_id, split, area_code, metric, value)``."""
    return (
        wide.select("area_code", *[F.col(m).cast("double") for m in metrics])
        .unpivot(["area_code"], metrics, "metric", "value")
        .select(F.lit(run_id).alias("run_id"), F.lit(split).alias("split"), "area_code", "metric", "value")
    )


def record(table: LatestRowTable, rows: DataFrame, batch_id: str) -> None:
    stamped = rows.withColumn("recorded_at", F.current_timestamp().cast("timestamp_ntz"))
    table.append(stamped, batch_id)


def run_rows(spark: SparkSession, table: LatestRowTable, run_id: str, batch_id: str | None = None) -> DataFrame:
    """Rows of the run's latest recording, or of the recording ``batch_id`` (which may be empty)."""
    if batch_id is not None:
        return table.batch(spark, batch_id).where(F.col("run_id") == run_id)
    latest = F.max("recorded_at").over(Window.partitionBy("run_id"))
    rows = table.read(spark, F.col("run_id") == run_id).withColumn("__latest", latest)
    return rows.where(F.col("recorded_at") == F.col("__latest")).drop("__latest")
