"""Market-feed jobs: from the raw price, load and generation feeds to the cleaned hourly table.

``data_dir`` is the folder holding the landed tables (``<name>.parquet``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.time import ts_literal
from gridcast.operators import features, grid, provenance, quality, series
from gridcast.operators.series import MARKET_VALUE_COLUMNS
from gridcast.session import new_output_dir, use_utc
from gridcast.sources.store import write_and_read, write_table
from gridcast.sources.tables import read_table

KEYS = ["area_code"]
GENERATION_COLUMNS = [c for c in MARKET_VALUE_COLUMNS if c not in ("price_eur_mwh", "load_mw")]
CLEAN_COLUMNS = ["area_code", "ts", *MARKET_VALUE_COLUMNS, "is_imputed"]


def _price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "price_feed")


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "load_feed")


def _unit_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "unit_generation")


# ---------------------------------------------------------------- price grid


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's hourly price series on a regular grid, absent hours as null rows."""
    prices = series.price_series(_price_feed(spark, data_dir))
    return grid.reindex_to_grid(prices, KEYS, "ts", present_col="present")


def reindex_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price grid per area from its first to its last hour; ``present`` marks landed hours."""
    return price_grid(spark, data_dir).select("area_code", "ts", "price_eur_mwh", "present")


def filled_price_grid(
    spark: SparkSession, data_dir: str, max_gap_periods: int = 2, method: str = "ffill"
) -> DataFrame:
    g = price_grid(spark, data_dir).select("area_code", "ts", "price_eur_mwh")
    return grid.fill_short_gaps(g, KEYS, "ts", ["price_eur_mwh"], max_gap_periods, method)


def fill_gaps_ffill(spark: SparkSession, data_dir: str, max_gap_periods: int = 2) -> DataFrame:
    """Forward-fill runs of at most ``max_gap_periods`` missing hourly prices per area."""
    return filled_price_grid(spark, data_dir, max_gap_periods, "ffill")


def fill_gaps_interpolate(spark: SparkSession, data_dir: str, max_gap_periods: int = 2) -> DataFrame:
    """Linearly interpolate runs of at most ``max_gap_periods`` missing hourly prices per area."""
    return filled_price_grid(spark, data_dir, max_gap_periods, "interpolate")


class EmptyResultError(ValueError):
    """A step that must leave rows left none."""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled price grid rows that still miss the price are dropped.

    Fails when no row remains; the check reads only until the first row.
    """
    kept = fill_gaps_ffill(spark, data_dir).where(F.col("price_eur_mwh").isNotNull())
    if kept.isEmpty():
        raise EmptyResultError("no complete price row remains after gap filling")
    return kept


def detect_gaps(spark: SparkSession, data_dir: str, max_gap_periods: int = 2) -> DataFrame:
    """Per area: distinct price hours, steps longer than the fillable gap, largest step."""
    prices = series.price_series(_price_feed(spark, data_dir))
    return grid.detect_gaps(prices, KEYS, "ts", max_gap_periods).select(
        "area_code", "hours", "long_gaps", "max_step_hours", "reported"
    )


def clip_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2023-12-01 00:00:00",
    end: str = "2024-01-31 23:00:00",
) -> DataFrame:
    """Price rows whose delivery hour lies in ``[start, end]``, both ends inclusive."""
    p = _price_feed(spark, data_dir)
    return p.where(F.col("delivery_start").between(ts_literal(start), ts_literal(end)))


def validate_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: strict series checks on the raw price feed with counts of each defect."""
    return quality.validate_price_feed(_price_feed(spark, data_dir)).select(
        "area_code", "rows", "null_prices", "duplicate_times", "off_grid", "unordered", "passes"
    )


def quarantine_price_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw price rows into accepted and rejected rows with every reason.

    Accepted rows go to ``<out>/clean``, rejected rows with their reasons to
    ``<out>/quarantine``; the returned frame reads both back, so every input
    row is accounted for exactly once.
    """
    tagged = quality.quarantine_price_rows(_price_feed(spark, data_dir))
    out = out_dir or new_output_dir(spark, "quarantine_price_rows")
    tagged.persist()
    try:
        accepted = tagged.where("accepted").drop("reasons", "accepted")
        clean = write_and_read(accepted, f"{out}/clean")
        rejected = write_and_read(tagged.where(~F.col("accepted")), f"{out}/quarantine")
    finally:
        tagged.unpersist()
    clean = clean.select(
        "*", F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("accepted")
    )
    return clean.unionByName(rejected)


def normalize_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load period text read as UTC instants, with an ``ok`` flag for readable rows."""
    return series.normalize_load_times(_load_feed(spark, data_dir))


def dedupe_feed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generation row per unit and hour, chosen by chunk, publication, then value."""
    return series.dedupe_generation(_unit_generation(spark, data_dir))


def rollup_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated unit generation summed into five source columns per area and hour."""
    gen = series.dedupe_generation(_unit_generation(spark, data_dir))
    return series.rollup_generation(gen)


def unit_generation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality per generating unit: rows, repeats, revisions, nulls, range, gaps, spellings."""
    return quality.unit_generation_quality(_unit_generation(spark, data_dir))


# ------------------------------------------------------------ aligned feeds


def aligned_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.market_series(
        _price_feed(spark, data_dir), _load_feed(spark, data_dir), _unit_generation(spark, data_dir)
    )


def align_market_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of hourly price, load and rolled-up generation per area on time."""
    return aligned_market(spark, data_dir)


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive grid hours where any aligned value is missing, with their length."""
    aligned = aligned_market(spark, data_dir)
    g = grid.reindex_to_grid(aligned, KEYS, "ts")
    return grid.missing_runs(g, KEYS, "ts", MARKET_VALUE_COLUMNS).select(
        "area_code", "run_start", "run_end", "run_hours"
    )


def dataset_manifest_of(df: DataFrame, value_cols: Sequence[str] = MARKET_VALUE_COLUMNS) -> DataFrame:
    return provenance.dataset_manifest(df, KEYS, "ts", value_cols).select(
        "area_code", "variable", "rows", "first_ts", "last_ts", "non_null"
    )


def dataset_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Describe the aligned market data per area and variable; written after the data.

    The aligned frame is written first, then its manifest is computed from
    the written files and stored beside it, so the manifest always describes
    data that exists.
    """
    out = out_dir or new_output_dir(spark, "dataset_manifest")
    stored = write_and_read(aligned_market(spark, data_dir), f"{out}/aligned")
    return write_and_read(dataset_manifest_of(stored), f"{out}/manifest")


# ------------------------------------------------------------ cleaned table


def source_coverage(aligned: DataFrame) -> DataFrame:
    """Per area ``has_{source}``: whether any of its hours has a value of the generation source."""
    return aligned.groupBy(*KEYS).agg(*[(F.count(s) > 0).alias(f"has_{s}") for s in GENERATION_COLUMNS])


def fill_market_grid(
    aligned: DataFrame, max_gap_periods: int = 2, method: str = "ffill", coverage: DataFrame | None = None
) -> DataFrame:
    """Aligned feeds on each area's hourly grid with short runs filled, every grid row kept.

    A row is incomplete when its price, load or a covered generation source is
    missing; a source that an area never reports stays null and does not count.
    Coverage is that of ``aligned`` unless given (see :func:`source_coverage`).
    ``complete`` marks rows with every value they need after filling.
    """
    covered = [f"has_{s}" for s in GENERATION_COLUMNS]
    if coverage is None:
        area = grid.whole_series(KEYS, "ts")
        known = aligned.select("*", *[(F.count(s).over(area) > 0).alias(f"has_{s}") for s in GENERATION_COLUMNS])
    else:
        known = aligned.join(coverage, KEYS, "left")
    g = grid.reindex_to_grid(known, KEYS, "ts", constant_cols=covered)
    # Uncovered sources hold zeros while runs are judged and filled.
    held = g.withColumns({s: F.when(F.col(f"has_{s}"), F.col(s)).otherwise(0.0) for s in GENERATION_COLUMNS})
    filled = grid.fill_short_gaps(held, KEYS, "ts", list(MARKET_VALUE_COLUMNS), max_gap_periods, method)
    complete = F.lit(True)
    for c in MARKET_VALUE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    filled = filled.withColumn("complete", complete)
    return filled.withColumns({s: F.when(F.col(f"has_{s}"), F.col(s)) for s in GENERATION_COLUMNS})


def drop_incomplete(filled: DataFrame) -> DataFrame:
    """Rows of runs longer than the limit (and short runs with nothing to fill from) are dropped."""
    return filled.where("complete").select(*CLEAN_COLUMNS)


def filled_market_grid(
    spark: SparkSession,
    data_dir: str,
    max_gap_periods: int = 2,
    method: str = "ffill",
) -> DataFrame:
    return fill_market_grid(aligned_market(spark, data_dir), max_gap_periods, method)


def clean_market_table(
    spark: SparkSession,
    data_dir: str,
    max_gap_periods: int = 2,
    method: str = "ffill",
) -> DataFrame:
    """The cleaned hourly table: grid rows that are complete after filling short runs."""
    filled = filled_market_grid(spark, data_dir, max_gap_periods, method)
    return drop_incomplete(filled)


def imputation_stats_of(filled: DataFrame) -> DataFrame:
    return (
        filled.groupBy("area_code")
        .agg(
            F.count(F.lit(1)).alias("grid_rows"),
            F.count_if("is_imputed").alias("imputed"),
            F.lit(0).cast("bigint").alias("unfilled"),
            F.count_if(~F.col("complete")).alias("dropped"),
        )
        .withColumn("kept", F.col("grid_rows") - F.col("dropped"))
    )


def imputation_stats(spark: SparkSession, data_dir: str, max_gap_periods: int = 2) -> DataFrame:
    """Per area: grid rows, rows imputed in short runs, rows dropped in long gaps, rows kept."""
    return imputation_stats_of(filled_market_grid(spark, data_dir, max_gap_periods)).select(
        "area_code", "grid_rows", "imputed", "unfilled", "dropped", "kept"
    )


def check_ingest_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Verdict of the source gate for the ingested batch; raises when it mixes sources.

    Without ``batch_id`` the latest batch written is the one being ingested.
    """
    manifests = read_table(spark, data_dir, "feed_manifests")
    verdicts = provenance.source_consistency(manifests)
    if batch_id is None:
        latest = manifests.groupBy("batch_id").agg(F.max("written_at").alias("w"))
        row = latest.orderBy(F.col("w").desc(), F.col("batch_id").desc()).select("batch_id").first()
        if row is None:
            return verdicts.limit(0)
        batch_id = row["batch_id"]
    verdict = verdicts.where(F.col("batch_id") == batch_id)
    mixed = verdict.where(~F.col("passes")).first()
    if mixed is not None:
        raise provenance.MixedSourcesError(
            f"batch {batch_id} mixes real ({mixed['n_real']}) and synthetic "
            f"({mixed['n_synthetic']}) entries"
        )
    return verdict


FEED_TABLES = {"price": "price_feed", "load": "load_feed", "generation": "unit_generation"}


def gate_feed_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trace raw feed rows to the batches that delivered them and withhold batches of mixed sources.

    Stores every row of a feed under ``<feed>/gate=released``, ``withheld`` or
    ``pending`` (no batch names it yet) with its batch and verdict, and counts
    the rows per feed, area and batch.
    """
    spark = use_utc(spark)
    out = out_dir or new_output_dir(spark, "gate_feed_batches")
    manifests = read_table(spark, data_dir, "feed_manifests")
    counts = []
    for feed, table in FEED_TABLES.items():
        rows = read_table(spark, data_dir, table)
        earliest = rows.agg(F.min("published_at")).first()[0]
        deliveries = provenance.delivering_batches(manifests, feed, str((earliest or dt.datetime(1970, 1, 1)).date()))
        gate = F.when(F.col("verdict").isNull(), "pending").when(F.col("verdict") == "mixed", "withheld").otherwise("released")
        traced = provenance.trace_batches(rows, deliveries).withColumn("gate", gate)
        stored = write_and_read(traced, f"{out}/{feed}", ["gate"])
        per_batch = stored.groupBy("area_code", "batch_id", "verdict", "gate").agg(F.count(F.lit(1)).alias("rows"))
        released = (F.col("gate") == "released").alias("released")
        counts.append(per_batch.select(F.lit(feed).alias("feed"), "area_code", "batch_id", "rows", "verdict", released))
    return reduce(DataFrame.unionByName, counts)


def ingest_market_feeds(
    spark: SparkSession,
    data_dir: str,
    max_gap_periods: int = 2,
    method: str = "ffill",
    batch_id: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Turn the raw feeds into the cleaned hourly table per area and store it.

    Steps: check each feed's columns and types (on read); gate the batch on
    its sources before anything is written; fill short gaps and drop long
    ones; write the table partitioned by area, then per-area manifests,
    imputation counts and the generation sources an area never reports.  Returns the table as written.
    """
    spark = use_utc(spark)
    check_ingest_batch(spark, data_dir, batch_id)
    out = out_dir or new_output_dir(spark, "ingest_market_feeds")
    filled = filled_market_grid(spark, data_dir, max_gap_periods, method)
    filled.persist()
    try:
        stored = write_and_read(drop_incomplete(filled), f"{out}/clean", ["area_code"])
        write_table(dataset_manifest_of(stored), f"{out}/manifest")
        write_table(imputation_stats_of(filled), f"{out}/imputation")
        missing = F.array_compact(F.array(*[F.when(~F.col(f"has_{s}"), F.lit(s)) for s in GENERATION_COLUMNS]))
        write_table(filled.select("area_code", missing.alias("uncovered_sources")).distinct(), f"{out}/uncovered")
    finally:
        filled.unpersist()
    return stored


# ------------------------------------------------------------ provenance


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free digest of each area's raw price rows, with their count."""
    p = _price_feed(spark, data_dir)
    return provenance.content_fingerprint(p, KEYS).select("area_code", "row_count", "digest")


def source_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest batch: real, synthetic and unknown entries and the gate verdict."""
    m = read_table(use_utc(spark), data_dir, "feed_manifests", ["batch_id", "source"])
    return provenance.source_consistency(m).select(
        "batch_id", "n_real", "n_synthetic", "n_unknown", "verdict", "passes"
    )


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fetch request: whether stored data serves it, and the serving entry."""
    spark = use_utc(spark)
    req = read_table(spark, data_dir, "fetch_requests")
    man = read_table(spark, data_dir, "feed_manifests")
    return provenance.coverage_check(req, man)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly downloads that cover every fetch request stored data cannot serve."""
    served = coverage_check(spark, data_dir).where("served").select("request_id")
    requests = read_table(spark, data_dir, "fetch_requests")
    return provenance.backfill_plan(requests.join(served, "request_id", "left_anti"))


# ------------------------------------------------------------ long gaps kept


def hour_exact_features(
    spark: SparkSession, data_dir: str, max_gap_periods: int = 2, out_dir: str | None = None
) -> DataFrame:
    """The market table and its price features with long gaps kept as missing hours.

    Every grid hour has its row, so a lag is exactly as many hours old as its
    name says.  Also stores, per area, how many rows stayed incomplete.
    """
    spark = use_utc(spark)
    out = out_dir or new_output_dir(spark, "hour_exact_features")
    filled = write_and_read(filled_market_grid(spark, data_dir, max_gap_periods).select(*CLEAN_COLUMNS, "complete"), f"{out}/grid")
    kept = imputation_stats_of(filled).select("area_code", "grid_rows", "imputed", F.col("dropped").alias("unfilled"))
    write_table(kept, f"{out}/imputation")
    return filled.select(
        *CLEAN_COLUMNS,
        *features.lag_columns("price_eur_mwh", KEYS, "ts", features.DEFAULT_LAGS),
        *features.rolling_columns("price_eur_mwh", KEYS, "ts", features.DEFAULT_ROLLING_WINDOWS),
    )
