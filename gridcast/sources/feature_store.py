"""Stored feature tables: data partitioned by series key, column metadata and a manifest.

A stored table is a folder with ``data/`` (Parquet, partitioned by the
series key) and ``_manifest/`` (one JSON record written last: rows per series,
schema, every column's metadata, the definition and its hash).  The manifest is
the commit marker: a table without one is incomplete and is refused, and so
is one whose series no longer have the rows it names.
"""

from __future__ import annotations

import hashlib
import json
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.sources.store import write_table

ROLES = ("identifier", "target", "feature", "meta")


class FeatureTableError(ValueError):
    """A stored feature table is incomplete or disagrees with its metadata."""


class StaleDefinitionWarning(UserWarning):
    """A stored feature table was built from another feature definition."""


def definition_hash(definition: Mapping) -> str:
    """Hash of the feature definition (target, resolution, feature blocks)."""
    text = json.dumps(definition, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(text.encode()).hexdigest()


def declare(df: DataFrame, specs: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Attach ``role`` and ``group`` metadata to every column named in ``specs``."""
    out = []
    for c in df.columns:
        if c in specs:
            out.append(F.col(c).alias(c, metadata=dict(specs[c])))
        else:
            out.append(F.col(c))
    return df.select(*out)


def column_specs(df: DataFrame) -> dict[str, dict[str, str]]:
    return {f.name: dict(f.metadata) for f in df.schema.fields}


def undeclared_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if f.metadata.get("role") not in ROLES or not f.metadata.get("group")
    ]


def write_feature_table(
    df: DataFrame,
    path: str,
    definition: Mapping,
    partition_by: Sequence[str] = ("area_code",),
    base: str | None = None,
) -> dict:
    """Store ``df`` with its column metadata; the manifest is written last.

    Refuses any column without a role and group before writing, and an
    empty result after it: the data is computed once, and without a
    manifest the written folder is never opened as a table.  Returns the
    manifest.

    With ``base``, the table continues the stored table there: it has that
    table's rows up to the times in ``kept_until`` (``area_code``, ``edge``),
    stored beside the data, and may itself be empty.
    """
    missing = undeclared_columns(df)
    if missing:
        raise FeatureTableError(f"undeclared feature table columns: {missing}")
    spark = df.sparkSession
    write_table(df, f"{path}/data", partition_by)
    stored = spark.read.schema(df.schema).parquet(f"{path}/data")
    parts = _part_rows(stored, partition_by)
    if not parts and base is None:
        raise FeatureTableError("refusing to store an empty feature table")
    manifest = {
        "rows": sum(n for _, n in parts),
        "part_rows": parts,
        "base": base,
        "schema": df.schema.jsonValue(),
        "columns": len(df.columns),
        "column_order": list(df.columns),
        "column_specs": column_specs(df),
        "definition": dict(definition),
        "definition_hash": definition_hash(definition),
        "partition_by": list(partition_by),
    }
    _write_manifest(spark, path, manifest)
    return manifest


def _part_rows(data: DataFrame, partition_by: Sequence[str]) -> list[list]:
    """Row count of each stored series, in a fixed order."""
    counts = data.groupBy(*partition_by).count().collect()
    return sorted([[*map(str, r[:-1])], r[-1]] for r in counts)


def _write_manifest(spark: SparkSession, path: str, manifest: Mapping) -> None:
    record = spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string")
    record.coalesce(1).write.mode("errorifexists").text(f"{path}/_manifest")


def read_manifest(spark: SparkSession, path: str) -> dict:
    try:
        lines = spark.read.text(f"{path}/_manifest").collect()
    except Exception as exc:
        raise FeatureTableError(f"feature table at {path} has no manifest") from exc
    if len(lines) != 1:
        raise FeatureTableError(f"feature table at {path} has a damaged manifest")
    return json.loads(lines[0][0])


def read_feature_table(
    spark: SparkSession, path: str, definition: Mapping | None = None
) -> DataFrame:
    """Open a stored feature table, checking completeness and column metadata.

    Fails when the manifest, the data or some of its rows are missing, when a
    stored column lacks metadata, or when the metadata names a column the data
    lacks.  Columns have the types they were written with.  A
    definition hash that differs from ``definition`` only warns.
    """
    manifest = read_manifest(spark, path)
    typed = spark.read.schema(StructType.fromJson(manifest["schema"]))
    try:
        # A table that adds no row to its base has no file to take a schema from.
        data = (spark.read if manifest["part_rows"] else typed).parquet(f"{path}/data")
    except Exception as exc:
        raise FeatureTableError(f"feature table at {path} has no data part") from exc
    specs = manifest["column_specs"]
    order = manifest["column_order"]
    absent = [c for c in order if c not in data.columns]
    if absent:
        raise FeatureTableError(f"metadata names columns missing from the data: {absent}")
    extra = [c for c in data.columns if c not in specs]
    if extra:
        raise FeatureTableError(f"stored columns without metadata: {extra}")
    for f in data.schema.fields:
        if f.name in manifest["partition_by"]:
            continue
        meta = dict(f.metadata)
        if meta and meta != specs[f.name]:
            raise FeatureTableError(f"column {f.name} metadata disagrees with the manifest")
    if definition is not None and definition_hash(definition) != manifest["definition_hash"]:
        warnings.warn(
            f"feature table at {path} was built from another feature definition",
            StaleDefinitionWarning,
            stacklevel=2,
        )
    rows = typed.parquet(f"{path}/data").select(*order)
    if _part_rows(rows, manifest["partition_by"]) != manifest["part_rows"]:
        raise FeatureTableError(f"feature table at {path} lacks rows that its manifest names")
    if manifest["base"] is not None:
        edges = spark.read.parquet(f"{path}/kept_until")
        kept = read_feature_table(spark, manifest["base"]).join(edges, "area_code").where(F.col("ts") <= F.col("edge"))
        rows = kept.select(*order).unionByName(rows)
    return declare(rows, specs)
