"""Feature operators for hourly series.

Every window feature uses the same window (series keys, ordered by time), so
Spark computes calendar, holiday, lagged-covariate, lag, rolling and
difference columns with one shuffle and one sort per series.  "Rows
earlier" counts rows of the series, not hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LAGS = (1, 2, 3, 24, 48, 168)
DEFAULT_ROLLING_WINDOWS = (24, 168)
DEFAULT_DIFF_ORDERS = (1, 2)
DEFAULT_SMOOTH_WINDOWS = (3, 6, 12)
DEFAULT_COVARIATES = ("coal_mw", "gas_mw", "hydro_mw", "load_mw", "solar_mw", "wind_mw")
CALENDAR_COLUMNS = (
    "hour",
    "day_of_week",
    "month",
    "week_of_year",
    "is_holiday",
    "is_workday",
    "days_to_next_holiday",
    "days_since_last_holiday",
)


def series_window(keys: Sequence[str], ts: str = "ts"):
    return Window.partitionBy(*keys).orderBy(ts)


def calendar_columns(ts: str = "ts") -> list[Column]:
    """Hour 0-23, weekday with Monday 0, month and ISO week, all from the UTC time."""
    t = F.col(ts)
    return [
        F.hour(t).alias("hour"),
        F.weekday(t).alias("day_of_week"),
        F.month(t).alias("month"),
        F.weekofyear(t).alias("week_of_year"),
    ]


def holiday_dimension(holidays: DataFrame, key: str = "area_code") -> DataFrame:
    """Per (key, day) from each key's first to its last holiday: the holiday flag and
    whole days to the next and since the last holiday (both 0 on a holiday).

    Built from the holiday table alone (a few thousand days per key), so it
    never re-reads the data it is joined to.  Holidays listed twice count once.
    """
    hol = holidays.select(key, "day").distinct()
    span = hol.groupBy(key).agg(F.min("day").alias("__first"), F.max("day").alias("__last"))
    days = span.select(key, F.explode(F.sequence("__first", "__last")).alias("day"))
    marked = days.join(hol.withColumn("__h", F.lit(True)), [key, "day"], "left").withColumn(
        "__h", F.coalesce("__h", F.lit(False))
    )
    fwd = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(key).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    hday = F.when(F.col("__h"), F.col("day"))
    scanned = marked.withColumn("__last", F.max(hday).over(fwd)).withColumn("__next", F.min(hday).over(bwd))
    return scanned.select(
        key,
        "day",
        F.col("__h").alias("is_holiday"),
        F.datediff("__next", "day").cast("bigint").alias("days_to_next_holiday"),
        F.datediff("day", "__last").cast("bigint").alias("days_since_last_holiday"),
    )


def holiday_features(df: DataFrame, holidays: DataFrame, ts: str = "ts", key: str = "area_code") -> DataFrame:
    """Add ``is_holiday``, ``days_to_next_holiday`` and ``days_since_last_holiday``.

    All three come from the UTC date of ``ts`` and the holidays of the row's
    key.  Dates inside a key's holiday span are looked up in
    :func:`holiday_dimension`; dates before the first holiday only have a
    next one, dates after the last only a previous one, and keys without
    holidays get false and nulls.  Keyed by country, both lookups hold a few
    thousand days whatever the number of series.
    """
    dim = holiday_dimension(holidays, key).withColumnRenamed("day", "__day")
    bounds = holidays.select(key, "day").groupBy(key).agg(
        F.min("day").alias("__first"), F.max("day").alias("__last")
    )
    staged = df.withColumn("__day", F.to_date(ts))
    staged = staged.join(dim, [key, "__day"], "left")
    staged = staged.join(bounds, key, "left")
    d = F.col("__day")
    to_next = F.coalesce(
        F.col("days_to_next_holiday"), F.when(d < F.col("__first"), F.datediff("__first", d).cast("bigint"))
    )
    since = F.coalesce(
        F.col("days_since_last_holiday"), F.when(d > F.col("__last"), F.datediff(d, "__last").cast("bigint"))
    )
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"),
        to_next.alias("days_to_next_holiday"),
        since.alias("days_since_last_holiday"),
    )


def holiday_flag(df: DataFrame, holidays: DataFrame, ts: str = "ts", key: str = "area_code") -> DataFrame:
    """Add ``is_holiday``: the UTC date of ``ts`` is a holiday of the row's area.

    ``holidays`` has ``(key, day)``; repeated days count once; rows of an
    area without holidays get false.
    """
    flags = holidays.select(key, F.col("day").alias("__day")).distinct().withColumn("__h", F.lit(True))
    out = df.withColumn("__day", F.to_date(ts)).join(flags, [key, "__day"], "left")
    return out.select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col("__h"), F.lit(False)).alias("is_holiday")
    )


def holiday_proximity(df: DataFrame, holidays: DataFrame, ts: str = "ts", key: str = "area_code") -> DataFrame:
    """Add ``days_to_next_holiday`` and ``days_since_last_holiday`` from the UTC date."""
    return holiday_features(df, holidays, ts, key).drop("is_holiday")


def calendar_features(df: DataFrame, holidays: DataFrame, ts: str = "ts", key: str = "area_code") -> DataFrame:
    """Add hour, weekday, month, ISO week, holiday and workday columns from the UTC date."""
    flagged = holiday_flag(df, holidays, ts, key)
    return flagged.select(
        *[F.col(c) for c in df.columns],
        *calendar_columns(ts),
        "is_holiday",
    ).withColumn("is_workday", (F.col("day_of_week") < 5) & ~F.col("is_holiday"))


def availability_lag(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    columns: Sequence[str] = DEFAULT_COVARIATES,
    lag_rows: int | dict[str, int] = 1,
) -> DataFrame:
    """Replace each covariate by its value ``L`` rows earlier, as known at prediction time.

    New columns are ``{col}_lag{L}h`` in name order; the raw columns are
    dropped; absent columns are skipped.  ``L`` below 1 is an error.
    """
    lags = {c: (lag_rows[c] if isinstance(lag_rows, dict) else lag_rows) for c in columns}
    for c, L in lags.items():
        if L < 1:
            raise ValueError(f"availability lag for {c} must be at least 1, got {L}")
    present = sorted(c for c in columns if c in df.columns)
    w = series_window(keys, ts)
    added = [F.lag(c, lags[c]).over(w).alias(f"{c}_lag{lags[c]}h") for c in present]
    return df.select(*[F.col(c) for c in df.columns if c not in present], *added)


def lag_columns(target: str, keys: Sequence[str], ts: str, periods: Sequence[int]) -> list[Column]:
    w = series_window(keys, ts)
    return [F.lag(target, p).over(w).alias(f"lag_{p}h") for p in sorted(set(periods))]


def rolling_columns(
    target: str, keys: Sequence[str], ts: str, windows: Sequence[int], include_current: bool = True
) -> list[Column]:
    """Trailing mean and sample deviation over the last ``n`` rows (partial windows count).

    With ``include_current`` the frame ends at the current row; otherwise it
    ends one row earlier, so the feature never sees the value it predicts.
    """
    w = series_window(keys, ts)
    out = []
    for n in windows:
        frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
        out.append(F.avg(target).over(frame).alias(f"rolling_mean_{n}h"))
        out.append(F.stddev_samp(target).over(frame).alias(f"rolling_std_{n}h"))
    return out


def lag_features(
    df: DataFrame, keys: Sequence[str], ts: str = "ts", target: str = "price_eur_mwh", periods=DEFAULT_LAGS
) -> DataFrame:
    """Add ``lag_{p}h``: the target ``p`` rows earlier in the series."""
    return df.select("*", *lag_columns(target, keys, ts, periods))


def rolling_features(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    target: str = "price_eur_mwh",
    windows=DEFAULT_ROLLING_WINDOWS,
    include_current: bool = True,
) -> DataFrame:
    """Add ``rolling_mean_{n}h`` and ``rolling_std_{n}h`` over trailing windows."""
    return df.select("*", *rolling_columns(target, keys, ts, windows, include_current))


def derivative_features(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    target: str = "price_eur_mwh",
    orders=DEFAULT_DIFF_ORDERS,
    windows=DEFAULT_SMOOTH_WINDOWS,
) -> DataFrame:
    """Add ``{target}_diff_{n}_w{w}``: trailing mean now minus trailing mean ``n`` rows earlier.

    Order 2 is a lag-2 difference of the smoothed series, not a second
    difference.  The smoothed series is computed once per window and shared
    by every order.
    """
    w = series_window(keys, ts)
    smooth = {win: f"__s{win}" for win in windows}
    staged = df.select("*", *[F.avg(target).over(w.rowsBetween(1 - win, 0)).alias(smooth[win]) for win in windows])
    diffs = [
        (F.col(smooth[win]) - F.lag(smooth[win], n).over(w)).alias(f"{target}_diff_{n}_w{win}")
        for n in orders
        for win in windows
    ]
    return staged.select(*[F.col(c) for c in df.columns], *diffs)
