"""Provenance: dataset manifests, content fingerprints, source gates and cache coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_MARK = "\u0000"
_FIELD_SEP = "\u0001"
# Hex digits of the row hash summed per slice: 15 hex digits (60 bits) per
# slice keeps each sum far below the decimal(38,0) limit for any row count.
_SLICES = [(1 + 15 * i, 15) for i in range(4)]
#: Lengths of the blocks that stored ranges are filed in; the last holds any range of dates.
BLOCK_DAYS = [4**i for i in range(12)]


def dataset_manifest(
    df: DataFrame, keys: Sequence[str], ts: str, value_cols: Sequence[str]
) -> DataFrame:
    """Per series and variable: row count, time range and non-null count.

    One aggregation per series key computes every column's count; the
    result is then unpivoted to ``(*keys, variable, rows, first_ts, last_ts,
    non_null)``.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        *[F.count(c).alias(f"__nn_{i}") for i, c in enumerate(value_cols)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("variable"), F.col(f"__nn_{i}").alias("non_null"))
            for i, c in enumerate(value_cols)
        ]
    )
    return per_key.select(*keys, "rows", "first_ts", "last_ts", F.explode(pairs).alias("__v")).select(
        *keys, "__v.variable", "rows", "first_ts", "last_ts", "__v.non_null"
    )


def canonical_row_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """Unambiguous text of a row: every value cast to text, null marked, fields separated."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(_NULL_MARK)) for c in cols]
    return F.concat_ws(_FIELD_SEP, *parts)


def content_fingerprint(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order-free digest of the multiset of rows per key.

    Each row's SHA-256 is cut into four 60-bit slices that are summed as
    exact decimals per key; sums are commutative, so the digest ignores row
    order and partitioning, while a changed, added, removed or repeated row
    changes the sums.  The digest is the SHA-256 of the row count and the
    four sums.  The sums aggregate partially on each partition, so one large
    key costs no more than many small ones.
    """
    cols = df.columns
    h = F.sha2(canonical_row_text(df, cols), 256)
    slices = [
        F.conv(F.substring(h, start, length), 16, 10).cast("decimal(38,0)").alias(f"__s{i}")
        for i, (start, length) in enumerate(_SLICES)
    ]
    staged = df.select(*keys, *slices)
    sums = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(f"__s{i}").alias(f"__t{i}") for i in range(len(_SLICES))],
    )
    text = F.concat_ws(
        ":", F.col("row_count").cast("string"), *[F.col(f"__t{i}").cast("string") for i in range(len(_SLICES))]
    )
    return sums.select(*keys, "row_count", F.sha2(text, 256).alias("digest"))


def normalized_source() -> Column:
    return F.lower(F.trim(F.col("source")))


def source_consistency(manifests: DataFrame) -> DataFrame:
    """Per ingest batch: counts of real, synthetic and unknown entries and a verdict.

    A batch mixing real and synthetic entries is ``mixed`` and does not pass.
    """
    s = normalized_source()
    counts = manifests.groupBy("batch_id").agg(
        F.count_if(s == "real").alias("n_real"),
        F.count_if(s == "synthetic").alias("n_synthetic"),
        F.count_if(s.isNull() | ~s.isin("real", "synthetic")).alias("n_unknown"),
    )
    verdict = (
        F.when((F.col("n_real") > 0) & (F.col("n_synthetic") > 0), "mixed")
        .when(F.col("n_real") > 0, "real")
        .when(F.col("n_synthetic") > 0, "synthetic")
        .otherwise("unknown")
    )
    return counts.withColumn("verdict", verdict).withColumn("passes", F.col("verdict") != "mixed")


def delivering_batches(manifests: DataFrame, feed: str, earliest: str) -> DataFrame:
    """Which ingest batch delivered the rows of a feed published in which interval, per subject and day.

    A batch delivers what was published after the subject's previous manifest entry and up to its own
    (of entries written together, the one of lowest id counts).  Each interval is repeated for
    every day it touches, from the day ``earliest`` on, so that rows find theirs by an equal day and no
    subject's rows are sorted.  Returns ``(subject, day, after, upto, batch_id, verdict)``.
    """
    verdicts = source_consistency(manifests).select("batch_id", "verdict")
    entries = manifests.where(F.col("feed") == feed).withColumn("subject", F.lower(F.trim("subject")))
    first = F.min(F.struct("entry_id", "batch_id"))["batch_id"].alias("batch_id")
    written = entries.groupBy("subject", F.col("written_at").alias("upto")).agg(first)
    previous = F.lag("upto").over(Window.partitionBy("subject").orderBy("upto"))
    spans = written.withColumn("after", previous).where(F.to_date("upto") >= F.lit(earliest).cast("date"))
    start = F.greatest(F.coalesce(F.to_date("after"), F.lit(earliest).cast("date")), F.lit(earliest).cast("date"))
    days = spans.withColumn("day", F.explode(F.sequence(start, F.to_date("upto"))))
    return days.join(verdicts, "batch_id", "left").select("subject", "day", "after", "upto", "batch_id", "verdict")


def trace_batches(rows: DataFrame, deliveries: DataFrame, subject: str = "area_code", published: str = "published_at") -> DataFrame:
    """Each of ``rows`` with the ``batch_id`` that delivered it and its ``verdict``; both null while pending."""
    keyed = rows.select("*", F.lower(F.trim(subject)).alias("__subject"), F.to_date(published).alias("__day"))
    d = deliveries
    inside = (d["after"].isNull() | (F.col(published) > d["after"])) & (F.col(published) <= d["upto"])
    joined = keyed.join(d, (F.col("__subject") == d["subject"]) & (F.col("__day") == d["day"]) & inside, "left")
    return joined.select(*[keyed[c] for c in rows.columns], d["batch_id"], d["verdict"])


class MixedSourcesError(ValueError):
    """An ingest batch mixes real and synthetic data."""


def coverage_check(requests: DataFrame, manifests: DataFrame) -> DataFrame:
    """For each fetch request: is it served by stored data, and by which entry.

    An entry serves a request when feed matches, subject matches ignoring
    case and surrounding spaces, the entry's range encloses the request's,
    the entry stores every requested variable, and its source is real (or
    synthetic when the request allows it).  Entries without source or
    variables serve nothing.  The serving entry is the latest written, then
    the highest ``entry_id``.

    An entry that serves a request covers the request's first day.  Entries
    are filed by the length of their range: in blocks of 1, 4, 16, ... days, the
    shortest that are as long as the range, of which it touches two at most.  A
    request looks into the one block of each length that holds its first day, so
    an entry over decades costs what one over a day costs.  Of entries that store
    the same only the latest is kept, and requests of the same shape share one
    lookup.
    """
    src = normalized_source()
    stored = manifests.where(F.col("variables").isNotNull() & src.isin("real", "synthetic")).groupBy(
        F.col("feed").alias("__feed"),
        F.lower(F.trim("subject")).alias("__subject"),
        F.col("range_start").alias("__start"),
        F.col("range_end").alias("__end"),
        F.array_sort(F.array_distinct("variables")).alias("__vars"),
        (src == "synthetic").alias("__synthetic"),
    )
    latest = stored.agg(F.max(F.struct("written_at", "entry_id")).alias("__latest"))
    first, last = F.unix_date(F.to_date("__start")), F.unix_date(F.to_date("__end"))
    length = F.element_at(F.filter(F.array(*map(F.lit, BLOCK_DAYS)), lambda days: days > last - first), 1)
    sized = latest.where(last >= first).withColumn("__length", length)
    block = F.explode(F.sequence(F.floor(first / F.col("__length")), F.floor(last / F.col("__length"))))
    entries = sized.withColumn("__block", block)
    shape_cols = ["feed", "subject", "range_start", "range_end", "variables", "allow_synthetic"]
    req = requests.select(
        "request_id",
        "feed",
        F.lower(F.trim("subject")).alias("subject"),
        "range_start",
        "range_end",
        F.array_sort(F.array_distinct("variables")).alias("variables"),
        "allow_synthetic",
    )
    lengths = F.explode(F.array(*map(F.lit, BLOCK_DAYS)))
    shapes = req.select(*shape_cols).distinct().withColumn("length", lengths)
    shapes = shapes.withColumn("block", F.floor(F.unix_date(F.to_date("range_start")) / F.col("length")))
    cond = (
        (shapes["feed"] == entries["__feed"])
        & (shapes["subject"] == entries["__subject"])
        & (shapes["length"] == entries["__length"])
        & (shapes["block"] == entries["__block"])
        & (entries["__start"] <= shapes["range_start"])
        & (entries["__end"] >= shapes["range_end"])
        & (F.size(F.array_except(shapes["variables"], entries["__vars"])) == 0)
        & (~entries["__synthetic"] | shapes["allow_synthetic"])
    )
    best = (
        shapes.join(entries, cond, "inner")
        .groupBy(*shape_cols)
        .agg(F.max("__latest")["entry_id"].alias("entry_id"))
    )
    return (
        req.join(best, shape_cols, "left")
        .select("request_id", F.col("entry_id").isNotNull().alias("served"), "entry_id")
    )


def backfill_plan(missed: DataFrame) -> DataFrame:
    """The fewest downloads, of one calendar year at most, that cover all ``missed`` requests.

    Requests of one feed and subject (ignoring case and surrounding spaces)
    whose hours overlap or follow each other are merged, then cut at every new
    year.  ``variables`` are all that any request of the merged range wants;
    ``requests`` counts those that overlap the piece.  Requests that end
    before they start are ignored.
    """
    rows = missed.where(F.col("range_end") >= F.col("range_start")).select(
        "feed",
        F.lower(F.trim("subject")).alias("subject"),
        F.date_trunc("hour", "range_start").cast("timestamp_ntz").alias("start"),
        F.date_trunc("hour", "range_end").cast("timestamp_ntz").alias("end"),
        "variables",
    )
    group = ["feed", "subject"]
    order = Window.partitionBy(*group).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("start") > reached + F.make_dt_interval(F.lit(0), F.lit(1)))
    merged = rows.withColumn("opens", opens).withColumn("range_no", F.count_if("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = merged.groupBy(*group, "range_no").agg(
        F.min("start").alias("first"),
        F.max("end").alias("last"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set("variables"))))).alias("variables"),
    )
    years = F.explode(F.sequence(F.year("start"), F.year("end"))).alias("year")
    pieces = merged.select(*group, "range_no", years).groupBy(*group, "range_no", "year").agg(F.count("*").alias("requests"))
    new_year = F.make_date("year", F.lit(1), F.lit(1)).cast("timestamp_ntz")
    last_hour = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(1))
    return pieces.join(ranges, [*group, "range_no"]).select(
        *group, F.greatest("first", new_year).alias("range_start"), F.least("last", last_hour).alias("range_end"), "variables", "requests"
    )
