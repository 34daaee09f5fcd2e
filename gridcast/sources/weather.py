"""Landed weather responses: parse JSON bodies into hourly rows, keep the latest per hour.

A response body is a JSON object whose ``hourly`` member holds a ``time``
array (zone-less ``YYYY-MM-DDTHH:MM`` meaning UTC) and one array per
variable, element by element.  Bodies are parsed with Spark's variant type,
so a body is read once, non-numeric elements are recognised by their JSON
type, and malformed bodies are detected without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.operators.series import keep_by_precedence
from gridcast.sources.latest_table import LatestRowTable

WEATHER_VARIABLES = (
    "temperature_2m",
    "wind_speed_100m",
    "shortwave_radiation",
    "cloud_cover",
    "precipitation",
)

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def normalize_location(c: str | Column = "location") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def _numbers(path: str) -> Column:
    """Array at ``path`` with numeric elements as doubles and anything else as null."""
    arr = f"try_variant_get(__v, '{path}', 'array<variant>')"
    return F.expr(
        f"transform({arr}, e -> CASE WHEN schema_of_variant(e) RLIKE '{_NUMERIC_VARIANT}' "
        f"THEN try_variant_get(e, '$', 'double') END)"
    )


def _staged(responses: DataFrame, variables: Sequence[str]) -> DataFrame:
    parsed = responses.withColumn("__v", F.expr("try_parse_json(body)"))
    is_object = F.expr("__v IS NOT NULL AND schema_of_variant(__v) LIKE 'OBJECT%'")
    times = F.expr("try_variant_get(__v, '$.hourly.time', 'array<string>')")
    cols = [F.col(c) for c in responses.columns if c != "body"]
    return parsed.select(
        *cols,
        is_object.alias("__object"),
        times.alias("__time"),
        *[_numbers(f"$.hourly.{v}").alias(f"__{v}") for v in variables],
    )


def _reasons(variables: Sequence[str]) -> Column:
    missing = [F.when(F.col(f"__{v}").isNull(), F.lit(f"missing:{v}")) for v in variables]
    repeated = F.when(
        F.size(F.array_distinct("__time")) < F.size("__time"), F.lit("repeated_time")
    )
    checks = F.array_compact(F.array(F.when(F.col("__time").isNull(), F.lit("missing:time")), *missing, repeated))
    return F.when(~F.col("__object"), F.array(F.lit("bad_json"))).otherwise(checks)


def parse_weather_responses(
    responses: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> tuple[DataFrame, DataFrame]:
    """Split responses into hourly rows of accepted ones and rejected ones with reasons.

    Accepted rows: ``(response_id, location, area_code, requested_at, ts,
    *variables)``, one per element of ``hourly.time``; ``location`` is
    trimmed and lower-cased.  A response is rejected when its body is not a
    JSON object, lacks ``hourly.time`` or a variable, or repeats a time.
    Rejected: the response's columns without the body, plus ``reasons``.
    """
    staged = _staged(responses, variables).withColumn("__reasons", _reasons(variables))
    rejected = staged.where(F.size("__reasons") > 0).select(
        *[F.col(c) for c in responses.columns if c != "body"], F.col("__reasons").alias("reasons")
    )
    accepted = staged.where(F.size("__reasons") == 0)
    exploded = accepted.select(
        *[F.col(c) for c in responses.columns if c not in ("body", "location")],
        normalize_location("location").alias("location"),
        F.posexplode("__time").alias("__pos", "__t"),
        *[F.col(f"__{v}") for v in variables],
    )
    rows = exploded.select(
        *[F.col(c) for c in responses.columns if c not in ("body",)],
        F.try_to_timestamp(F.col("__t"), F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz").alias("ts"),
        *[F.try_element_at(F.col(f"__{v}"), F.col("__pos") + 1).alias(v) for v in variables],
    )
    return rows, rejected


def latest_weather(rows: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES) -> DataFrame:
    """One row per (location, ts): the value from the latest request, then highest response id."""
    cols = ["location", "ts", "requested_at", "response_id", *variables]
    return keep_by_precedence(
        rows.select(*cols), ["location", "ts"], ["requested_at", "response_id"]
    ).select("location", "ts", *variables, "response_id")


def location_areas(responses: DataFrame) -> DataFrame:
    """Each (normalized) location with the area of its responses and its slot.

    The slot is the text after the location's last ``-`` (e.g. ``wx0``).
    """
    loc = normalize_location("location")
    return responses.select(loc.alias("location"), "area_code").distinct().withColumn(
        "slot", F.element_at(F.split("location", "-"), -1)
    )


def weather_wide(
    history: DataFrame,
    locations: DataFrame,
    slots: Sequence[str] = ("wx0", "wx1"),
    variables: Sequence[str] = WEATHER_VARIABLES,
) -> DataFrame:
    """Per (area_code, ts): one ``{slot}__{variable}`` column per slot and variable.

    A conditional aggregation on (area_code, ts) replaces a pivot, so the
    column set is fixed by ``slots`` and no distinct pass over the data is
    needed.
    """
    h = history.join(locations, "location")
    aggs = [
        F.max(F.when(F.col("slot") == s, F.col(v))).alias(f"{s}__{v}") for s in slots for v in variables
    ]
    return h.groupBy("area_code", "ts").agg(*aggs)


def weather_history_table(path: str) -> LatestRowTable:
    """Stored weather history: latest row per (location, ts) by request time, then response id."""
    schema = StructType.fromDDL(
        "location string, ts timestamp_ntz, "
        + ", ".join(f"{v} double" for v in WEATHER_VARIABLES)
        + ", response_id bigint, requested_at timestamp_ntz"
    )
    return LatestRowTable(path, schema, ["location", "ts"], ["requested_at", "response_id"])
