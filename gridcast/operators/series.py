"""Raw feeds to hourly series: precedence dedupe, load times, generation roll-up, alignment.

Raw rows are reduced on fine keys (``(area_code, hour)`` or
``(unit_id, hour)``) so a single large area never lands in one task; only the
reduced hourly series is later partitioned by area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.patterns import DEFAULT_SOURCES, matches_source, normalize_type
from gridcast.functions.time import is_whole_hour, parse_instant

MARKET_VALUE_COLUMNS = [
    "price_eur_mwh",
    "load_mw",
    "wind_mw",
    "solar_mw",
    "coal_mw",
    "gas_mw",
    "hydro_mw",
]


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: map it to null so Spark's null handling applies."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


# Grids (in powers of two) that values are split on before they are summed.
COARSE_GRID, FINE_GRID, GRID_LIMIT = 2.0**20, 2.0**50, 2.0**32


def order_free_sum(c: Column) -> Column:
    """Sum of doubles that comes out the same, to the last bit, in any order of rows.

    Each value is split into a multiple of 2^-20 and the rest, rounded to 2^-50. Sums of either part
    are exact as long as they stay below 2^33 and 2^3, so no order can round them differently.
    """
    coarse = F.rint(c * COARSE_GRID) / COARSE_GRID
    rest = F.when(F.abs(c) < GRID_LIMIT, F.rint((c - coarse) * FINE_GRID) / FINE_GRID).when(c.isNotNull(), 0.0)
    return F.sum(coarse) + F.sum(rest)


def keep_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str | Column]
) -> DataFrame:
    """Keep one row per ``keys``: the one whose ``precedence`` tuple is largest.

    Tuples compare field by field and null sorts lowest.  Rows equal in every
    precedence field are exact repeats for our feeds, so any of them may win.
    The reduction is a single aggregation on ``keys`` with map-side partial
    aggregation, never a per-key sort of the raw rows.  A column named in
    ``precedence`` travels once.
    """
    payload = [c for c in df.columns if c not in keys]
    order = [F.col(p) if isinstance(p, str) else p.alias(f"__p{i}") for i, p in enumerate(precedence)]
    rest = [F.col(c) for c in payload if c not in [p for p in precedence if isinstance(p, str)]]
    winner = F.max(F.struct(*order, *rest)).alias("__w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col("__w")[c].alias(c) for c in payload]
    )


def price_rows_on_grid(price_feed: DataFrame) -> DataFrame:
    """Price rows that fall on a whole hour, NaN prices as null."""
    return price_feed.where(is_whole_hour("delivery_start")).withColumn(
        "price_eur_mwh", nan_to_null("price_eur_mwh")
    )


def current_prices(price_feed: DataFrame) -> DataFrame:
    """One row per (area_code, delivery_start): the current price record.

    Only whole-hour rows count.  The highest ``chunk_no`` wins, then the latest
    ``published_at``, then the highest price with null lowest; NaN is null.
    Returns all price_feed columns.
    """
    rows = price_rows_on_grid(price_feed)
    return keep_by_precedence(
        rows,
        ["area_code", "delivery_start"],
        ["chunk_no", "published_at", "price_eur_mwh"],
    ).select("area_code", "delivery_start", "price_eur_mwh", "chunk_no", "published_at")


def price_series(price_feed: DataFrame) -> DataFrame:
    """Hourly price series ``(area_code, ts, price_eur_mwh)``; null prices are kept as rows."""
    return current_prices(price_feed).select(
        "area_code", F.col("delivery_start").alias("ts"), "price_eur_mwh"
    )


def normalize_load_times(load_feed: DataFrame) -> DataFrame:
    """Read load period text as UTC instants.

    ``ts`` is null and ``ok`` false when the trimmed text is blank, a date
    only, or not a date-time; NaN load is null.  Rows are passed through one
    for one.
    """
    ts = parse_instant("period_start")
    return load_feed.select(
        "area_code",
        "period_start",
        ts.alias("ts"),
        ts.isNotNull().alias("ok"),
        nan_to_null("load_mw").alias("load_mw"),
        "published_at",
    )


def load_series(load_feed: DataFrame) -> DataFrame:
    """Hourly load series ``(area_code, ts, load_mw)``.

    Unreadable times are dropped; per hour the latest ``published_at`` wins,
    then the highest load (null lowest).
    """
    rows = normalize_load_times(load_feed).where("ok")
    return keep_by_precedence(
        rows.select("area_code", "ts", "load_mw", "published_at"),
        ["area_code", "ts"],
        ["published_at", "load_mw"],
    ).select("area_code", "ts", "load_mw")


def dedupe_generation(unit_generation: DataFrame) -> DataFrame:
    """One row per (unit_id, ts): the highest ``chunk_no``, then latest
    ``published_at``, then highest ``generation_mw`` (null lowest).

    Other columns come unchanged from the winning row.  Rows tied on all
    three (the same reading under two spellings of the type) keep the
    highest area code, then the highest type text, so the choice never
    depends on row order.
    """
    return keep_by_precedence(
        unit_generation,
        ["unit_id", "ts"],
        ["chunk_no", "published_at", nan_to_null("generation_mw")],
    ).select(
        "unit_id", "ts", "area_code", "psr_type", "generation_mw", "chunk_no", "published_at"
    )


def rollup_generation(
    generation: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES
) -> DataFrame:
    """Sum unit generation into ``{source}_mw`` columns per (area_code, ts).

    A row counts once for each source its normalized production type
    matches.  A source is the sum of non-null generation of matching rows,
    0 when matching rows exist but are all null, and null when no row
    matches at that hour.  Expects deduplicated rows (see
    :func:`dedupe_generation`).
    """
    t = normalize_type("psr_type")
    g = nan_to_null("generation_mw")
    aggs = [
        order_free_sum(F.when(matches_source(t, s), F.coalesce(g, F.lit(0.0)))).alias(f"{s}_mw")
        for s in sources
    ]
    return generation.groupBy("area_code", "ts").agg(*aggs)


def align_market_feeds(
    prices: DataFrame, loads: DataFrame, generation: DataFrame
) -> DataFrame:
    """Full outer join of hourly price, load and generation series on (area_code, ts).

    One row per (area_code, ts) present in any input; absent values are null.
    Each input has at most one row per key, so the join is computed as a
    union followed by one aggregation on (area_code, ts): a single shuffle
    for all three series instead of one per join.
    """
    keys = ["area_code", "ts"]
    inputs = [prices, loads, generation]
    value_cols = [c for c in MARKET_VALUE_COLUMNS if any(c in d.columns for d in inputs)]
    tagged = None
    for i, d in enumerate(inputs):
        part = d.select(
            *keys,
            F.lit(i).alias("__src"),
            *[(F.col(c) if c in d.columns else F.lit(None).cast("double")).alias(c) for c in value_cols],
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    owner = {c: next(i for i, d in enumerate(inputs) if c in d.columns) for c in value_cols}
    return tagged.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__src") == owner[c], F.col(c))).alias(c) for c in value_cols]
    )


def market_series(price_feed: DataFrame, load_feed: DataFrame, unit_generation: DataFrame) -> DataFrame:
    """Aligned hourly market frame straight from the three raw feeds.

    Prices and loads are reduced to one row per (area_code, hour) and unit
    generation to one row per (unit_id, hour); then a single aggregation on
    (area_code, ts) over the union of those rows both rolls generation up
    into sources and aligns the three feeds.  Generation rows are shuffled
    twice in all (per unit, then per area and hour, after map-side partial
    sums), prices and loads twice, and no join is needed.
    """
    keys = ["area_code", "ts"]
    price = price_series(price_feed).select(
        *keys, "price_eur_mwh", F.lit(None).cast("double").alias("load_mw"),
        F.lit(None).cast("string").alias("__type"), F.lit(None).cast("double").alias("__gen"),
    )
    load = load_series(load_feed).select(
        *keys, F.lit(None).cast("double").alias("price_eur_mwh"), "load_mw",
        F.lit(None).cast("string").alias("__type"), F.lit(None).cast("double").alias("__gen"),
    )
    units = dedupe_generation(unit_generation).select(
        *keys, F.lit(None).cast("double").alias("price_eur_mwh"), F.lit(None).cast("double").alias("load_mw"),
        normalize_type("psr_type").alias("__type"),
        F.coalesce(nan_to_null("generation_mw"), F.lit(0.0)).alias("__gen"),
    )
    rows = price.unionByName(load).unionByName(units)
    t = F.col("__type")
    gen_aggs = [
        order_free_sum(F.when(t.isNotNull() & matches_source(t, s), F.col("__gen"))).alias(f"{s}_mw")
        for s in DEFAULT_SOURCES
    ]
    # Each feed has at most one row per key, so max() picks that row's value.
    return rows.groupBy(*keys).agg(
        F.max("price_eur_mwh").alias("price_eur_mwh"), F.max("load_mw").alias("load_mw"), *gen_aggs
    ).select(*keys, *MARKET_VALUE_COLUMNS)
