"""Regular time grids, missing runs and gap filling.

Each series is windowed once, ordered by time: run detection and filling use
only bounded frames (``max_gap`` rows on either side) plus one running count,
so the whole operator is a single sort per series.  A series' rows are
bounded by its time span (one row per grid step), not by the size of the raw
feeds, which keeps per-series partitions small however large the feeds grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILL_METHODS = ("ffill", "interpolate")


def _interval(step_hours: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(step_hours))


def reindex_to_grid(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    step_hours: int = 1,
    present_col: str | None = None,
    constant_cols: Sequence[str] = (),
) -> DataFrame:
    """Put each series on a regular grid from its first to its last time; absent
    times become rows of nulls.

    The grid starts at each series' first time; rows off that grid are
    discarded, not averaged.  With ``present_col`` a boolean column tells
    which grid rows had a row in ``df``.  ``constant_cols`` hold one value per
    series, which absent times get too.

    The grid is built inside one window per series: every on-grid row emits
    itself plus the empty steps up to the next row (``lead``), so the input
    is read once and never joined back to its own bounds.  ``df`` must have
    at most one row per ``(*keys, ts)``.
    """
    step_us = step_hours * 3_600_000_000
    w = Window.partitionBy(*keys).orderBy(ts)
    first = F.first(ts).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    on_grid = df.withColumn("__first", first).where(
        F.timestamp_diff("MICROSECOND", F.col("__first"), F.col(ts)) % step_us == 0
    )
    nxt = F.lead(ts).over(w)
    last_step = F.coalesce(nxt - _interval(step_hours), F.col(ts))
    staged = on_grid.withColumn("__upto", last_step).withColumn(
        "__grid", F.explode(F.sequence(F.col(ts), F.col("__upto"), _interval(step_hours)))
    )
    is_row = F.col("__grid") == F.col(ts)
    values = [c for c in df.columns if c not in (*keys, ts)]
    cols = [
        *[F.col(k) for k in keys],
        F.col("__grid").alias(ts),
        *[F.col(c) if c in constant_cols else F.when(is_row, F.col(c)).alias(c) for c in values],
    ]
    if present_col:
        cols.append(is_row.alias(present_col))
    return staged.select(*cols)


def _series_window(keys: Sequence[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def whole_series(keys: Sequence[str], ts: str):
    """Frame of all rows of a series, in the ordered window, so that it needs no pass of its own."""
    return _series_window(keys, ts).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def mark_short_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value_cols: Sequence[str],
    max_gap: int,
) -> DataFrame:
    """Add ``__pos`` (grid position from 1), ``__complete`` and ``__fillable``.

    A run is a maximal stretch of consecutive rows with a null in any of
    ``value_cols``.  A row is fillable when its run has at most ``max_gap``
    rows.  The nearest complete row on each side is looked up in bounded
    frames of ``max_gap`` rows; the start and end of a series count as
    boundaries.
    """
    w = _series_window(keys, ts)
    complete = F.lit(True)
    for c in value_cols:
        complete = complete & F.col(c).isNotNull()
    rows = F.count(F.lit(1)).over(whole_series(keys, ts))
    staged = df.select("*", complete.alias("__complete"), F.row_number().over(w).alias("__pos"), rows.alias("__rows"))
    pos, n = F.col("__pos"), F.col("__rows")
    complete_pos = F.when(F.col("__complete"), pos)
    if max_gap <= 0:
        return staged.withColumn("__fillable", F.lit(False))
    prev_complete = F.max(complete_pos).over(w.rowsBetween(-max_gap, -1))
    next_complete = F.min(complete_pos).over(w.rowsBetween(1, max_gap))
    before = F.coalesce(prev_complete, F.when(pos <= max_gap, F.lit(0)))
    after = F.coalesce(next_complete, F.when(pos + max_gap >= n + 1, n + 1))
    fillable = (
        ~F.col("__complete")
        & before.isNotNull()
        & after.isNotNull()
        & ((after - before - 1) <= max_gap)
    )
    return staged.withColumn("__fillable", fillable)


def fill_short_gaps(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    value_cols: Sequence[str] | None = None,
    max_gap: int = 2,
    method: str = "ffill",
    flag_col: str = "is_imputed",
) -> DataFrame:
    """Fill runs of at most ``max_gap`` incomplete grid rows; leave longer runs null.

    ``ffill`` carries each column's last known value forward; a run at the
    start of a series stays null.  ``interpolate`` is linear in grid position
    between the known values around the row; a run at the end takes the last
    known value and one at the start stays null.  ``flag_col`` marks rows of
    short runs that ended up with every value known.  Expects a gridded frame
    (see :func:`reindex_to_grid`).
    """
    if method not in FILL_METHODS:
        raise ValueError(f"unsupported fill method {method!r}; supported: {FILL_METHODS}")
    if max_gap < 0:
        raise ValueError("max_gap must be >= 0")
    if value_cols is None:
        value_cols = [c for c in df.columns if c not in (*keys, ts)]
    value_cols = list(value_cols)
    if not value_cols:
        raise ValueError("no value columns to fill")
    w = _series_window(keys, ts)
    marked = mark_short_runs(df, keys, ts, value_cols, max_gap)
    fillable = F.col("__fillable")
    pos = F.col("__pos")
    filled = {}
    for c in value_cols:
        v = F.col(c)
        if max_gap == 0:
            filled[c] = v
            continue
        if method == "ffill":
            prev_v = F.last(v, ignorenulls=True).over(w.rowsBetween(-max_gap, -1))
            candidate = prev_v
        else:
            known = F.when(v.isNotNull(), F.struct(pos.alias("p"), v.alias("v")))
            prev_k = F.last(known, ignorenulls=True).over(w.rowsBetween(-max_gap, -1))
            next_k = F.first(known, ignorenulls=True).over(w.rowsBetween(1, max_gap))
            span = next_k["p"] - prev_k["p"]
            interp = prev_k["v"] + (next_k["v"] - prev_k["v"]) * (pos - prev_k["p"]) / span
            candidate = F.when(next_k.isNull(), prev_k["v"]).otherwise(interp)
        filled[c] = F.when(v.isNull() & fillable, candidate).otherwise(v)
    out = marked.select(
        *[F.col(c) for c in marked.columns if c not in value_cols and not c.startswith("__")],
        *[filled[c].alias(c) for c in value_cols],
        "__fillable",
    )
    now_complete = F.lit(True)
    for c in value_cols:
        now_complete = now_complete & F.col(c).isNotNull()
    out = out.withColumn(flag_col, F.col("__fillable") & now_complete).drop("__fillable")
    ordered = [c for c in df.columns] + [flag_col]
    return out.select(*ordered)


def missing_runs(
    df: DataFrame, keys: Sequence[str], ts: str, value_cols: Sequence[str]
) -> DataFrame:
    """One row per run of consecutive grid rows where any of ``value_cols`` is null.

    Returns ``(*keys, run_start, run_end, run_hours)``.  Expects a gridded
    frame; a run spans rows even when different columns are missing in
    different rows.
    """
    w = _series_window(keys, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    incomplete = F.lit(False)
    for c in value_cols:
        incomplete = incomplete | F.col(c).isNull()
    labelled = df.select(*keys, ts, incomplete.alias("__inc")).withColumn(
        "__run", F.sum(F.when(~F.col("__inc"), 1).otherwise(0)).over(w)
    )
    return (
        labelled.where("__inc")
        .groupBy(*keys, "__run")
        .agg(
            F.min(ts).alias("run_start"),
            F.max(ts).alias("run_end"),
            F.count(F.lit(1)).alias("run_hours"),
        )
        .drop("__run")
    )


def detect_gaps(
    df: DataFrame, keys: Sequence[str], ts: str = "ts", max_gap: int = 2, step_hours: int = 1
) -> DataFrame:
    """Per series: distinct times, steps longer than ``(max_gap + 1)`` periods, largest step.

    Returns ``(*keys, hours, long_gaps, max_step_hours, reported)``;
    ``max_step_hours`` is null for a series with one time.  Only reports,
    never fails.
    """
    times = df.select(*keys, ts).distinct()
    w = _series_window(keys, ts)
    step = F.timestamp_diff("HOUR", F.lag(ts).over(w), F.col(ts))
    stepped = times.withColumn("__step", step)
    limit = (max_gap + 1) * step_hours
    return (
        stepped.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if(F.col("__step") > limit).alias("long_gaps"),
            F.max("__step").alias("max_step_hours"),
        )
        .withColumn("reported", F.col("long_gaps") > 0)
    )
