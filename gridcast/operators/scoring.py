"""Validation of incoming feature rows (JSON bodies) before scoring.

Each body is parsed once into a ``map<string, variant>``, which keeps every
JSON value's type, so text, null, NaN and Infinity are told apart from
numbers and booleans with built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.time import INSTANT_PATTERN, zoned_timestamp

# Features a scoring row must carry, in the model's order.
MODEL_FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "week_of_year",
    "is_holiday",
    "is_workday",
    "days_to_next_holiday",
    "days_since_last_holiday",
    "load_mw_lag1h",
    "solar_mw_lag1h",
    "wind_mw_lag1h",
    "lag_1h",
    "lag_2h",
    "lag_3h",
    "lag_24h",
    "lag_48h",
    "lag_168h",
    "rolling_mean_24h",
    "rolling_std_24h",
    "rolling_mean_168h",
    "rolling_std_168h",
)

# Inclusive value ranges of calendar features.
DEFAULT_RANGES = {
    "hour": (0, 23),
    "day_of_week": (0, 6),
    "month": (1, 12),
    "week_of_year": (1, 53),
    "is_holiday": (0, 1),
    "is_workday": (0, 1),
}

OPTIONAL_KEYS = ("timestamp",)
MAX_ROWS = 1000

# Number words outside the JSON standard that from_json reads as numbers.
NOT_JSON_NUMBERS = r"(?<=[:\[,]\s{0,9})[+-]?(NaN|Infinity|INF)(?=\s*[,}\]])"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_ZONED = r"(Z|:\d{2}(\.\d+)?[+-]\d{2}(:?\d{2})?)$"


def parsed_body(body: str | Column = "body") -> Column:
    """The body as ``map<string, variant>``; null when it is not a JSON object."""
    c = F.col(body) if isinstance(body, str) else body
    # Spark's parsers stop at the end of the object.  Text behind it breaks at least one of an
    # array and an object that the body is put into.
    plain = F.regexp_replace(c, NOT_JSON_NUMBERS, "0")
    whole = [F.try_parse_json(F.concat(F.lit(a), plain, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"x":', "}"))]
    return F.when(whole[0] & whole[1], F.from_json(c, "map<string,variant>"))


def variant_number(v: Column) -> Column:
    """Double value of a JSON number or boolean (as 0/1); null for anything else."""
    t = F.schema_of_variant(v)
    as_bool = F.try_variant_get(v, "$", "boolean").cast("double")
    as_num = F.try_variant_get(v, "$", "double")
    return F.when(t == "BOOLEAN", as_bool).when(t.rlike(_NUMERIC), as_num)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def row_errors(
    m: Column,
    features: Sequence[str] = MODEL_FEATURES,
    ranges: Mapping[str, tuple[float, float]] = DEFAULT_RANGES,
    optional: Sequence[str] = OPTIONAL_KEYS,
) -> Column:
    """Sorted distinct error codes of one parsed row (without the batch-size check)."""
    expected = F.array(*[F.lit(f) for f in features])
    allowed = F.array(*[F.lit(f) for f in [*features, *optional]])
    keys = F.map_keys(m)
    missing = F.transform(F.array_except(expected, keys), lambda k: F.concat(F.lit("missing:"), k))
    extra = F.transform(F.array_except(keys, allowed), lambda k: F.concat(F.lit("extra:"), k))
    # One lambda checks every feature against its bounds, so the plan does not grow with their number.
    open_range = (-float("inf"), float("inf"))
    bounds = [[F.lit(float(v)) for v in ranges.get(f, open_range)] for f in features]
    limits = F.array(*[F.struct(F.lit(f).alias("f"), lo.alias("lo"), hi.alias("hi")) for f, (lo, hi) in zip(features, bounds)])

    cells = F.transform(
        limits, lambda c: F.struct(c["f"].alias("f"), c["lo"].alias("lo"), c["hi"].alias("hi"), variant_number(m[c["f"]]).alias("x"))
    )

    def verdict(cell: Column) -> Column:
        outside = F.when(~cell["x"].between(cell["lo"], cell["hi"]), F.concat(F.lit("out_of_range:"), cell["f"]))
        return F.when(_finite(cell["x"]), outside).when(F.array_contains(keys, cell["f"]), F.concat(F.lit("not_number:"), cell["f"]))

    checks = []
    if "timestamp" in optional:
        ts_text = F.when(
            F.schema_of_variant(m["timestamp"]) == "STRING", F.try_variant_get(m["timestamp"], "$", "string")
        )
        ok = ts_text.isNotNull() & F.trim(ts_text).rlike(INSTANT_PATTERN) & F.trim(ts_text).rlike(_ZONED)
        ok = ok & zoned_timestamp(F.trim(ts_text)).isNotNull()
        checks.append(F.when(F.map_contains_key(m, "timestamp") & ~ok, F.lit("bad_timestamp")))
    errors = F.concat(missing, extra, F.array_compact(F.transform(cells, verdict)), F.array_compact(F.array(*checks).cast("array<string>")))
    return F.array_sort(F.array_distinct(errors))


def validate_feature_rows(
    requests: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    ranges: Mapping[str, tuple[float, float]] = DEFAULT_RANGES,
    max_rows: int | None = MAX_ROWS,
) -> DataFrame:
    """One row per distinct (request_id, row_no) with all its errors and ``valid``.

    Identical repeats count once.  A body that is not a JSON object gets only
    ``bad_json``.  Every row of a request with more than ``max_rows``
    distinct rows gets ``batch_too_large``.  The per-request row count is an
    aggregation joined back, so a large request is never gathered in one task.
    Returns the request columns plus ``errors`` and ``valid``, with the
    parsed body kept as ``__m`` for scoring.
    """
    rows = requests.dropDuplicates(["request_id", "row_no"])
    m = parsed_body("body")
    staged = rows.withColumn("__m", m)
    errs = F.when(F.col("__m").isNull(), F.array(F.lit("bad_json"))).otherwise(
        row_errors(F.col("__m"), features, ranges)
    )
    staged = staged.withColumn("errors", errs)
    if max_rows is not None:
        sizes = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("__rows"))
        staged = staged.join(sizes, "request_id")
        too_large = F.when(F.col("__rows") > max_rows, F.array(F.lit("batch_too_large"))).otherwise(
            F.array().cast("array<string>")
        )
        staged = staged.withColumn(
            "errors", F.array_sort(F.array_distinct(F.concat("errors", too_large)))
        ).drop("__rows")
    return staged.withColumn("valid", F.size("errors") == 0)


def feature_values(validated: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Valid rows with one double column per feature, taken from the body by name."""
    names = F.array(*[F.lit(f) for f in features])
    values = F.transform(names, lambda f: variant_number(F.col("__m")[f])).alias("__x")
    valid = validated.where("valid").select("request_id", "row_no", "area_code", values)
    return valid.select("request_id", "row_no", "area_code", *[F.col("__x")[i].alias(f) for i, f in enumerate(features)])
