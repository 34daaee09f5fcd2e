"""Landed feed tables: paths, expected columns and type checks.

Every job reads its inputs through :func:`read_table`, which projects only
the columns a job names (so the Parquet scan reads nothing else) and checks
that each named column exists with the expected type before any work is
planned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Expected column types of the landed tables (Spark simple type names).
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "areas": {
        "area_code": "string",
        "country_code": "string",
        "area_name": "string",
        "currency": "string",
        "trading_since": "date",
    },
    "price_feed": {
        "area_code": "string",
        "delivery_start": "timestamp_ntz",
        "price_eur_mwh": "double",
        "chunk_no": "int",
        "published_at": "timestamp_ntz",
    },
    "load_feed": {
        "area_code": "string",
        "period_start": "string",
        "load_mw": "double",
        "published_at": "timestamp_ntz",
    },
    "unit_generation": {
        "unit_id": "bigint",
        "area_code": "string",
        "psr_type": "string",
        "ts": "timestamp_ntz",
        "generation_mw": "double",
        "chunk_no": "int",
        "published_at": "timestamp_ntz",
    },
    "weather_responses": {
        "response_id": "bigint",
        "location": "string",
        "area_code": "string",
        "requested_at": "timestamp_ntz",
        "body": "string",
    },
    "holiday_days": {
        "country_code": "string",
        "day": "date",
        "holiday_name": "string",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "row_no": "int",
        "area_code": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "model_runs": {
        "run_id": "string",
        "run_name": "string",
        "experiment": "string",
        "started_at": "timestamp_ntz",
        "status": "string",
        "tags": "map<string,string>",
        "params": "map<string,string>",
        "metrics": "map<string,double>",
    },
    "feed_manifests": {
        "entry_id": "bigint",
        "batch_id": "bigint",
        "feed": "string",
        "subject": "string",
        "range_start": "timestamp_ntz",
        "range_end": "timestamp_ntz",
        "variables": "array<string>",
        "source": "string",
        "row_count": "bigint",
        "content_sha256": "string",
        "written_at": "timestamp_ntz",
    },
    "fetch_requests": {
        "request_id": "bigint",
        "feed": "string",
        "subject": "string",
        "range_start": "timestamp_ntz",
        "range_end": "timestamp_ntz",
        "variables": "array<string>",
        "allow_synthetic": "boolean",
        "requested_at": "timestamp_ntz",
    },
}

# Types that hold the same instants: a feed landed with zoned timestamps is
# accepted wherever a zone-less one is expected (and is converted on read).
_COMPATIBLE = {"timestamp_ntz": {"timestamp_ntz", "timestamp"}}


class SchemaMismatch(ValueError):
    """A landed table lacks a required column or has it with the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, name: str, columns: Iterable[str]) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has ``columns`` with the expected types."""
    expected = TABLE_COLUMNS[name]
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for col in columns:
        want = expected[col]
        got = actual.get(col)
        if got is None:
            problems.append(f"missing column {col}")
        elif got not in _COMPATIBLE.get(want, {want}):
            problems.append(f"column {col} is {got}, expected {want}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Schemas already read from a table's files, keyed by path and modification
# time, so a session that reads the same landed table many times infers its
# schema (a Spark job over the file footers) only once.
_SCHEMAS: dict[tuple[str, int], StructType] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(p).getModificationTime())


def _read(spark: SparkSession, path: str) -> DataFrame:
    key = (path, _modified(spark, path))
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read landed table ``name`` from ``data_dir``, pruned to ``columns``.

    Zoned timestamp columns are converted to zone-less UTC so every job sees
    one time type.
    """
    cols = list(columns) if columns is not None else list(TABLE_COLUMNS[name])
    df = _read(spark, table_path(data_dir, name))
    check_columns(df, name, cols)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for c in cols:
        if TABLE_COLUMNS[name][c] == "timestamp_ntz" and types[c] == "timestamp":
            out.append(df[c].cast("timestamp_ntz").alias(c))
        else:
            out.append(df[c])
    return df.select(*out)
