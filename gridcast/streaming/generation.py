"""Hourly source roll-up of unit generation, maintained from the generation feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.functions.patterns import DEFAULT_SOURCES
from gridcast.operators.series import rollup_generation
from gridcast.sources.latest_table import LatestRowTable
from gridcast.streaming.common import file_stream, start_batches

UNIT_COLUMNS = (
    "unit_id bigint, area_code string, psr_type string, ts timestamp_ntz, generation_mw double, "
    "chunk_no int, published_at timestamp_ntz"
)
MONTH_OF_HOUR = "date_format(ts, 'yyyy-MM')"
ROLLUP_COLUMNS = (
    "area_code string, ts timestamp_ntz, "
    + ", ".join(f"{s}_mw double" for s in DEFAULT_SOURCES)
    + ", empty boolean, seq bigint"
)


def unit_table(path: str) -> LatestRowTable:
    """Current row per (unit_id, ts): highest chunk, latest publication, highest value."""
    return LatestRowTable(
        path, StructType.fromDDL(UNIT_COLUMNS), ["unit_id", "ts"], ["chunk_no", "published_at", "generation_mw"], MONTH_OF_HOUR
    )


def rollup_table(path: str) -> LatestRowTable:
    """Roll-up per (area_code, ts); the latest recomputation (micro-batch sequence) wins."""
    return LatestRowTable(path, StructType.fromDDL(ROLLUP_COLUMNS), ["area_code", "ts"], ["seq"], MONTH_OF_HOUR)


def start_generation_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-area hourly roll-up current as unit generation files land.

    Each micro-batch is merged into the per-unit table; then only the
    (area, hour) cells that hold or ever held one of its units are recomputed
    from the current unit rows and upserted into the roll-up; a cell that its
    last unit has left is marked empty.  Of the unit log only the months
    that the batch has rows of are read, so a late row opens its own month
    and not all since.  A superseded unit row counts
    only through its winner, and late rows of any age update their cells.
    """
    units = unit_table(f"{table_dir}/units")
    rollup = rollup_table(f"{table_dir}/rollup")
    stream = file_stream(spark, source_dir, StructType.fromDDL(UNIT_COLUMNS), max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            units.append(batch, batch_id)
            months = units.parts_of(batch)
            if not months:
                return
            moved = batch.select("unit_id", "ts").distinct()
            touched = units.versions(spark, parts=months).join(moved, ["unit_id", "ts"], "left_semi").select("area_code", "ts").distinct()
            current = units.read(spark, parts=months).join(touched, ["area_code", "ts"], "left_semi")
            cells = touched.join(rollup_generation(current).withColumn("empty", F.lit(False)), ["area_code", "ts"], "left")
            seq = F.lit(batch_id).cast("bigint").alias("seq")
            rollup.append(cells.select("*", seq).withColumn("empty", F.coalesce("empty", F.lit(True))), batch_id)
        finally:
            batch.unpersist()

    return start_batches(stream, merge, checkpoint_dir, available_now, "generation_rollup")


def current_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    return rollup_table(f"{table_dir}/rollup").read(spark).where(~F.col("empty")).drop("empty", "seq")
