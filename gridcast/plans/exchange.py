"""CSV exchange of the cleaned hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.plans import market
from gridcast.session import new_output_dir, use_utc
from gridcast.sources import csv_io
from gridcast.sources.store import write_table

CLEAN_SCHEMA = (
    "area_code string, ts timestamp_ntz, price_eur_mwh double, load_mw double, wind_mw double, "
    "solar_mw double, coal_mw double, gas_mw double, hydro_mw double, is_imputed boolean"
)


def export_series_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned hourly table as headed CSV, one folder per area, and read it back."""
    spark = use_utc(spark)
    out = out_dir or new_output_dir(spark, "export_series_csv")
    csv_io.export_series_csv(market.clean_market_table(spark, data_dir), f"{out}/csv")
    rows, _ = load_csv(spark, f"{out}/csv", out)
    return rows


def load_csv(spark: SparkSession, path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read series CSV files at ``path``; the count of rejected lines is stored under ``out_dir``."""
    rows, rejected = csv_io.load_series_csv(use_utc(spark), path, StructType.fromDDL(CLEAN_SCHEMA))
    write_table(rejected.agg(F.count(F.lit(1)).alias("rejected_lines")), f"{out_dir}/rejected_count")
    return rows, rejected
