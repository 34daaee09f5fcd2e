"""Current hourly price table maintained from the price feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.operators.series import price_rows_on_grid
from gridcast.sources.latest_table import LatestRowTable
from gridcast.streaming.common import file_stream, start_batches

PRICE_COLUMNS = (
    "area_code string, delivery_start timestamp_ntz, price_eur_mwh double, chunk_no int, published_at timestamp_ntz"
)


def price_table(path: str) -> LatestRowTable:
    """One row per (area_code, delivery_start): highest chunk, then latest publication,
    then highest price (null lowest)."""
    return LatestRowTable(
        path,
        StructType.fromDDL(PRICE_COLUMNS),
        ["area_code", "delivery_start"],
        ["chunk_no", "published_at", "price_eur_mwh"],
        "date_format(delivery_start, 'yyyy-MM')",
    )


def start_price_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge landed price-feed files into the current price table, micro-batch by micro-batch.

    Only whole-hour rows count and NaN prices are null; a late revision,
    however late, replaces the stored row when it ranks higher.
    """
    table = price_table(table_dir)
    stream = file_stream(spark, source_dir, StructType.fromDDL(PRICE_COLUMNS), max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.append(price_rows_on_grid(batch), batch_id)

    return start_batches(stream, merge, checkpoint_dir, available_now, "price_table")


def current_price_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return price_table(table_dir).read(spark)
