"""Feature jobs: calendar, holidays, lagged covariates, weather and price-history features.

The full feature table is built once per area from the cleaned hourly table
(:func:`gridcast.plans.market.clean_market_table`), before any split, with
warm-up nulls kept.  All window features share one window per area, so the
table costs one shuffle of the hourly rows by area plus the weather join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.holidays import holiday_calendar_for_years
from gridcast.functions.time import parse_instant, ts_literal
from gridcast.operators import features as fx
from gridcast.operators import drift, grid
from gridcast.operators.series import market_series
from gridcast.plans import market
from gridcast.session import new_output_dir, use_utc
from gridcast.sources import feature_store, weather
from gridcast.sources.store import write_and_read, write_table
from gridcast.sources.tables import read_table

KEYS = ["area_code"]
TARGET = "price_eur_mwh"
COUNTRY = "country_code"
WEATHER_SLOTS = ("wx0", "wx1")
WEATHER_COLUMNS = [f"{s}__{v}" for s in WEATHER_SLOTS for v in weather.WEATHER_VARIABLES]
RESOLUTIONS = {"hourly": 1, "daily": 24, "weekly": 168}  # hours of a step
BLOCKS = ("calendar", "availability_lag", "weather", "lag", "rolling", "derivative")


@dataclass(frozen=True)
class FeatureLayout:
    """Which feature blocks a table has, and their periods and windows in rows."""

    blocks: tuple[str, ...] = BLOCKS
    covariates: tuple[str, ...] = tuple(sorted(fx.DEFAULT_COVARIATES))
    lags: tuple[int, ...] = fx.DEFAULT_LAGS
    rolling_windows: tuple[int, ...] = fx.DEFAULT_ROLLING_WINDOWS
    diff_orders: tuple[int, ...] = fx.DEFAULT_DIFF_ORDERS
    smooth_windows: tuple[int, ...] = fx.DEFAULT_SMOOTH_WINDOWS
    resolution: str = "hourly"

    def __post_init__(self):
        unknown = [b for b in self.blocks if b not in BLOCKS]
        if unknown:
            raise ValueError(f"unknown feature blocks: {unknown}")
        if self.resolution not in RESOLUTIONS:
            raise ValueError(f"unknown resolution {self.resolution!r}")
        if min([1, *self.lags, *self.rolling_windows, *self.diff_orders, *self.smooth_windows]) < 1:
            raise ValueError("lag periods and windows must be at least 1")

    def groups(self) -> dict[str, list[str]]:
        """Feature columns by group, in table order."""
        columns = {
            "calendar": list(fx.CALENDAR_COLUMNS),
            "availability_lag": [f"{c}_lag1h" for c in self.covariates],
            "weather": WEATHER_COLUMNS,
            "lag": [f"lag_{p}h" for p in sorted(set(self.lags))],
            "rolling": [f"rolling_{k}_{n}h" for n in self.rolling_windows for k in ("mean", "std")],
            "derivative": [f"{TARGET}_diff_{n}_w{w}" for n in self.diff_orders for w in self.smooth_windows],
        }
        return {b: columns[b] for b in BLOCKS if b in self.blocks}

    def column_specs(self) -> dict[str, dict[str, str]]:
        """Role and group of every column of the table, in order."""
        return {
            "area_code": {"role": "identifier", "group": "base"},
            "ts": {"role": "identifier", "group": "base"},
            TARGET: {"role": "target", "group": "base"},
            "is_imputed": {"role": "meta", "group": "imputation"},
            **{c: {"role": "feature", "group": g} for g, cols in self.groups().items() for c in cols},
        }

    def definition(self) -> dict:
        """What a stored table is a function of; its hash marks stale tables."""
        groups = self.groups()
        steps = {
            "lag": {"periods": list(self.lags)},
            "rolling": {"windows": list(self.rolling_windows)},
            "derivative": {"periods": list(self.diff_orders), "windows": list(self.smooth_windows)},
        }
        blocks = {block: {"columns": columns, **steps.get(block, {})} for block, columns in groups.items()}
        return {"target": TARGET, "resolution": self.resolution, "blocks": blocks}

    def look_back(self) -> int:
        """Rows before a row that its price features read."""
        smooth = max(self.diff_orders, default=0) + max(self.smooth_windows, default=0)
        return max(1, *self.lags, *self.rolling_windows, smooth)


DEFAULT_LAYOUT = FeatureLayout()

DEFAULT_TRAIN_END = "2023-12-31"


# ------------------------------------------------------------------ inputs


def holiday_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_days", [COUNTRY, "day"])


def with_country(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Rows with the country of their area, whose holidays apply to them."""
    return rows.join(read_table(spark, data_dir, "areas", ["area_code", COUNTRY]), "area_code", "left")


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "weather_responses")


def weather_history_from(responses: DataFrame) -> DataFrame:
    rows, _ = weather.parse_weather_responses(responses)
    return weather.latest_weather(rows)


def weather_by_area(responses: DataFrame) -> DataFrame:
    """Per (area_code, ts): the ``{slot}__{variable}`` columns of the area's locations."""
    history = weather_history_from(responses)
    return weather.weather_wide(history, weather.location_areas(responses), WEATHER_SLOTS)


# --------------------------------------------------------------- the table


def build_features(
    clean: DataFrame,
    holidays: DataFrame,
    weather_wide: DataFrame | None,
    include_current: bool = True,
    layout: FeatureLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """The feature table of ``layout`` from the cleaned hourly table, columns declared.

    ``clean`` has each row's ``country_code``, by which ``holidays`` apply.
    ``weather_wide`` is needed only for the weather block.
    ``include_current=False`` ends rolling windows one row before the
    current one, so no feature contains the value being predicted.
    """
    w = fx.series_window(KEYS, "ts")
    rows = clean
    if "weather" in layout.blocks:
        rows = rows.join(weather_wide, ["area_code", "ts"], "left")
    if "calendar" in layout.blocks:
        rows = fx.holiday_features(rows, holidays, key=COUNTRY)
    smooth = {win: f"__s{win}" for win in layout.smooth_windows}
    staged = rows.select("*", *[F.avg(TARGET).over(w.rowsBetween(1 - win, 0)).alias(smooth[win]) for win in smooth])
    columns = {
        "calendar": lambda: [
            *fx.calendar_columns("ts"),
            "is_holiday",
            ((F.weekday("ts") < 5) & ~F.col("is_holiday")).alias("is_workday"),
            "days_to_next_holiday",
            "days_since_last_holiday",
        ],
        "availability_lag": lambda: [F.lag(c, 1).over(w).alias(f"{c}_lag1h") for c in layout.covariates],
        "weather": lambda: WEATHER_COLUMNS,
        "lag": lambda: fx.lag_columns(TARGET, KEYS, "ts", layout.lags),
        "rolling": lambda: fx.rolling_columns(TARGET, KEYS, "ts", layout.rolling_windows, include_current),
        "derivative": lambda: [
            (F.col(smooth[win]) - F.lag(smooth[win], n).over(w)).alias(f"{TARGET}_diff_{n}_w{win}")
            for n in layout.diff_orders
            for win in layout.smooth_windows
        ],
    }
    table = staged.select("area_code", "ts", TARGET, "is_imputed", *[c for block in layout.groups() for c in columns[block]()])
    return feature_store.declare(table, layout.column_specs())


def feature_frame(spark: SparkSession, data_dir: str, layout: FeatureLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The feature table of the landed data, as a lazy frame (nothing stored)."""
    spark = use_utc(spark)
    clean = with_country(spark, data_dir, market.clean_market_table(spark, data_dir))
    wide = weather_by_area(weather_responses(spark, data_dir)) if "weather" in layout.blocks else None
    return build_features(clean, holiday_days(spark, data_dir), wide, layout=layout)


def store_feature_table(
    df: DataFrame, out: str, train_end: str = DEFAULT_TRAIN_END, layout: FeatureLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write the table (partitioned by area) and its manifest, then the reference snapshot."""
    feature_store.write_feature_table(df, f"{out}/features", layout.definition())
    stored = feature_store.read_feature_table(df.sparkSession, f"{out}/features", layout.definition())
    write_table(snapshot_rows(stored, train_end), f"{out}/reference_snapshot", KEYS)
    return stored


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, layout: FeatureLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build and store the feature table of ``layout`` once per area; returns the stored table.

    Refuses an empty result or undeclared columns; writes the manifest last
    and the reference snapshot after it.
    """
    out = out_dir or new_output_dir(spark, "feature_table")
    return store_feature_table(feature_frame(spark, data_dir, layout), out, layout=layout)


def read_feature_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Open a stored feature table with its checks; builds one first when none is given."""
    if table_dir is None:
        out = new_output_dir(spark, "feature_table")
        build_feature_table(spark, data_dir, out)
        table_dir = f"{out}/features"
    return feature_store.read_feature_table(spark, table_dir, DEFAULT_LAYOUT.definition())


def snapshot_rows(features: DataFrame, train_end: str = DEFAULT_TRAIN_END) -> DataFrame:
    """Training rows with no missing value in any column, whatever a run selects."""
    return features.where(F.col("ts") < ts_literal(train_end)).dropna(how="any")


def reference_snapshot(
    spark: SparkSession, data_dir: str, train_end: str = DEFAULT_TRAIN_END, out_dir: str | None = None
) -> DataFrame:
    """Store the complete training rows of the feature table for later drift comparison."""
    out = out_dir or new_output_dir(spark, "reference_snapshot")
    rows = snapshot_rows(feature_frame(spark, data_dir), train_end)
    return write_and_read(rows, f"{out}/snapshot", KEYS)


def feature_drift(
    spark: SparkSession, data_dir: str, latest_from: str = "2024-06-30", table_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Compare the feature rows from ``latest_from`` on with the stored training reference.

    Reads the feature table and reference snapshot stored below ``table_dir``;
    builds both first when none is given.  One row per area with latest rows
    and per feature.
    """
    spark = use_utc(spark)
    if table_dir is None:
        table_dir = out_dir or new_output_dir(spark, "feature_drift")
        build_feature_table(spark, data_dir, table_dir)
    stored = feature_store.read_feature_table(spark, f"{table_dir}/features", DEFAULT_LAYOUT.definition())
    reference = spark.read.schema(stored.schema).parquet(f"{table_dir}/reference_snapshot")
    columns = [c for c, spec in DEFAULT_LAYOUT.column_specs().items() if spec["role"] == "feature"]
    latest = stored.where(F.col("ts") >= ts_literal(latest_from))
    values = drift.long_values(reference, KEYS, columns, False).unionByName(drift.long_values(latest, KEYS, columns, True))
    return drift.feature_drift(values, [*KEYS, "feature"]).select(
        "area_code", "feature", "reference_rows", "latest_rows", "reference_mean", "latest_mean", "reference_std", "latest_std", "psi"
    )


# ------------------------------------------------- daily and weekly tables

DAILY_LAYOUT = FeatureLayout(("calendar", "lag", "rolling"), lags=(1, 7, 14), rolling_windows=(7, 28), resolution="daily")


def coarse_prices(spark: SparkSession, data_dir: str, resolution: str, max_gap_periods: int = 2) -> DataFrame:
    """Mean price per UTC day, or per week dated by its Sunday, with short gaps filled and long ones dropped."""
    day = F.to_date("ts")
    if resolution == "weekly":
        day = F.date_add(F.trunc(day, "week"), 6)
    hourly = market.price_grid(spark, data_dir).where(F.col(TARGET).isNotNull())
    steps = hourly.groupBy("area_code", day.cast("timestamp_ntz").alias("ts")).agg(F.avg(TARGET).alias(TARGET))
    on_grid = grid.reindex_to_grid(steps, KEYS, "ts", RESOLUTIONS[resolution])
    return grid.fill_short_gaps(on_grid, KEYS, "ts", [TARGET], max_gap_periods).where(F.col(TARGET).isNotNull())


def daily_feature_table(
    spark: SparkSession, data_dir: str, layout: FeatureLayout = DAILY_LAYOUT, out_dir: str | None = None
) -> DataFrame:
    """Build and store the price feature table of a daily or weekly ``layout``.

    Lags and windows count days or weeks.  Blocks that need other feeds than
    prices and holidays exist only at hourly resolution.
    """
    spark = use_utc(spark)
    if layout.resolution == "hourly" or {"availability_lag", "weather"} & set(layout.blocks):
        raise ValueError("daily and weekly tables have calendar, lag, rolling and derivative features only")
    out = out_dir or new_output_dir(spark, f"{layout.resolution}_feature_table")
    prices = with_country(spark, data_dir, coarse_prices(spark, data_dir, layout.resolution))
    table = build_features(prices, holiday_days(spark, data_dir), None, layout=layout)
    feature_store.write_feature_table(table, f"{out}/features", layout.definition())
    return feature_store.read_feature_table(spark, f"{out}/features", layout.definition())


# ------------------------------------------------------------ refresh


def _feature_inputs(
    spark: SparkSession, data_dir: str, start: str | None, end: str | None, coverage: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows and wide weather made only of feed rows from ``start`` to before ``end``."""

    def within(hour: Column) -> Column:
        after = F.lit(True) if start is None else hour >= ts_literal(start)
        return after if end is None else after & (hour < ts_literal(end))

    price = read_table(spark, data_dir, "price_feed").where(within(F.col("delivery_start")))
    load = read_table(spark, data_dir, "load_feed").where(within(parse_instant("period_start")))
    gen = read_table(spark, data_dir, "unit_generation").where(within(F.col("ts")))
    clean = market.drop_incomplete(market.fill_market_grid(market_series(price, load, gen), coverage=coverage))
    responses = weather_responses(spark, data_dir)
    rows, _ = weather.parse_weather_responses(responses)
    history = weather.latest_weather(rows.where(within(F.col("ts"))))
    wide = weather.weather_wide(history, weather.location_areas(responses), WEATHER_SLOTS)
    return with_country(spark, data_dir, clean), wide


def features_before(spark: SparkSession, data_dir: str, cut: str) -> DataFrame:
    """Feature table built only from feed rows whose hour lies before ``cut``."""
    clean, wide = _feature_inputs(use_utc(spark), data_dir, None, cut)
    return build_features(clean, holiday_days(spark, data_dir), wide)


def last_complete_hours(stored: DataFrame) -> DataFrame:
    """Per area the last stored hour that was not filled.

    New data cannot change anything up to it: later hours may belong to an
    outage whose end, and so whose length, the stored table did not know.
    """
    return stored.where(~F.col("is_imputed")).groupBy("area_code").agg(F.max("ts").alias("edge"))


def unless_coverage_changed(edges: DataFrame, stored: DataFrame, coverage: DataFrame) -> DataFrame:
    """``edges``, null where an area reports a generation source that it did not report before.

    Its earlier hours then count as incomplete, so nothing stored for it can be kept.
    """
    known = stored.groupBy("area_code").agg(*[(F.count(f"{s}_lag1h") > 0).alias(f"had_{s}") for s in market.GENERATION_COLUMNS])
    new = F.lit(False)
    for s in market.GENERATION_COLUMNS:
        new = new | (F.coalesce(f"has_{s}", F.lit(False)) & ~F.col(f"had_{s}"))
    joined = edges.join(known, "area_code").join(coverage, "area_code", "left")
    return joined.select("area_code", F.when(~new, F.col("edge")).alias("edge"))


def refreshed_rows(spark: SparkSession, data_dir: str, stored: DataFrame, edges: DataFrame) -> DataFrame:
    """Feature rows after each area's edge, from the feeds since the earliest edge.

    The stored prices before the edge give the price features their look-back.
    """
    bounds = edges.agg(F.min("edge"), F.count_if(F.col("edge").isNull())).first()
    start = None if bounds[0] is None or bounds[1] else str(bounds[0])
    coverage = market.source_coverage(market.rollup_generation(spark, data_dir))
    clean, wide = _feature_inputs(spark, data_dir, start, None, coverage)
    recent = clean.join(edges, "area_code", "left").where(F.col("edge").isNull() | (F.col("ts") >= F.col("edge")))
    newest_first = Window.partitionBy("area_code").orderBy(F.col("ts").desc())
    before = stored.select("area_code", "ts", TARGET, "is_imputed").join(edges, "area_code").where("ts < edge")
    before = before.withColumn("__age", F.row_number().over(newest_first)).where(F.col("__age") <= DEFAULT_LAYOUT.look_back()).drop("__age")
    rows = recent.unionByName(before, allowMissingColumns=True)
    built = build_features(rows.drop("edge"), holiday_days(spark, data_dir), wide)
    fresh = built.join(edges, "area_code", "left").where(F.col("edge").isNull() | (F.col("ts") > F.col("edge")))
    return feature_store.declare(fresh.select(*built.columns), DEFAULT_LAYOUT.column_specs())


def refresh_stored_table(spark: SparkSession, data_dir: str, table_dir: str, new_dir: str) -> DataFrame:
    """Version ``new_dir`` of the stored table at ``table_dir``, up to date with the feeds.

    Only rows after each area's last complete hour are computed and written;
    earlier ones stay in the old version's files, which the new manifest
    names.  The result equals a rebuild, and refreshing again changes nothing.
    """
    spark = use_utc(spark)
    definition = DEFAULT_LAYOUT.definition()
    stored = feature_store.read_feature_table(spark, table_dir, definition)
    coverage = market.source_coverage(market.rollup_generation(spark, data_dir))
    edges = write_and_read(unless_coverage_changed(last_complete_hours(stored), stored, coverage), f"{new_dir}/kept_until")
    fresh = refreshed_rows(spark, data_dir, stored, edges)
    feature_store.write_feature_table(fresh, new_dir, definition, base=table_dir)
    return feature_store.read_feature_table(spark, new_dir, definition)


def refresh_feature_table(
    spark: SparkSession, data_dir: str, cut: str = "2024-06-01", out_dir: str | None = None
) -> DataFrame:
    """Bring a feature table built before ``cut`` up to date with the full feeds."""
    out = out_dir or new_output_dir(spark, "refresh_feature_table")
    feature_store.write_feature_table(features_before(spark, data_dir, cut), f"{out}/v1", DEFAULT_LAYOUT.definition())
    current = refresh_stored_table(spark, data_dir, f"{out}/v1", f"{out}/v2")
    return current.select("area_code", "ts", TARGET, "lag_168h", "rolling_mean_168h")


# ------------------------------------------------------ single-block jobs


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.clean_market_table(use_utc(spark), data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, month, ISO week, holiday and workday columns of the cleaned table."""
    clean = _clean(spark, data_dir).select("area_code", "ts")
    out = fx.calendar_features(with_country(spark, data_dir, clean), holiday_days(spark, data_dir), key=COUNTRY)
    return out.select(
        "area_code", "ts", "hour", "day_of_week", "month", "week_of_year", "is_holiday", "is_workday"
    )


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows flagged when their UTC date is a holiday of the area's country."""
    clean = _clean(spark, data_dir).select("area_code", "ts")
    return fx.holiday_flag(with_country(spark, data_dir, clean), holiday_days(spark, data_dir), key=COUNTRY).select("area_code", "ts", "is_holiday")


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days to the next and since the last holiday for each hourly row."""
    clean = _clean(spark, data_dir).select("area_code", "ts")
    return fx.holiday_proximity(with_country(spark, data_dir, clean), holiday_days(spark, data_dir), key=COUNTRY).select(
        "area_code", "ts", "days_to_next_holiday", "days_since_last_holiday"
    )


def availability_lag(spark: SparkSession, data_dir: str, lag_rows: int = 1) -> DataFrame:
    """Each covariate replaced by its value ``lag_rows`` rows earlier; raw columns dropped."""
    clean = _clean(spark, data_dir).drop("is_imputed")
    return fx.availability_lag(clean, KEYS, "ts", fx.DEFAULT_COVARIATES, lag_rows)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price 1, 2, 3, 24, 48 and 168 rows earlier within each area."""
    clean = _clean(spark, data_dir)
    return clean.select("area_code", "ts", *fx.lag_columns(TARGET, KEYS, "ts", fx.DEFAULT_LAGS))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24- and 168-row mean and sample deviation of the price, current row included."""
    clean = _clean(spark, data_dir)
    return clean.select(
        "area_code", "ts", *fx.rolling_columns(TARGET, KEYS, "ts", fx.DEFAULT_ROLLING_WINDOWS)
    )


def derivative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed-price differences per order and smoothing window."""
    clean = _clean(spark, data_dir).select("area_code", "ts", TARGET)
    return fx.derivative_features(clean, KEYS, "ts", TARGET).drop(TARGET)


def join_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each area's hourly weather from its two locations as flat columns; row count unchanged.

    Also stores, per area, how many rows were left without any weather.
    """
    clean = _clean(spark, data_dir).select("area_code", "ts")
    wide = weather_by_area(weather_responses(spark, data_dir))
    joined = clean.join(wide, ["area_code", "ts"], "left").select("area_code", "ts", *WEATHER_COLUMNS)
    out = out_dir or new_output_dir(spark, "join_weather")
    stored = write_and_read(joined.repartition(*KEYS), f"{out}/joined", KEYS)
    write_table(weather_gap_report(stored), f"{out}/rows_without_weather")
    return stored


def weather_gap_report(joined: DataFrame) -> DataFrame:
    none = F.lit(True)
    for c in WEATHER_COLUMNS:
        none = none & F.col(c).isNull()
    return joined.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(none).alias("hours_without_weather")
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statutory holidays for the years of the price feed, padded by one year each side."""
    p = read_table(use_utc(spark), data_dir, "price_feed", ["delivery_start"])
    span = p.agg(F.min("delivery_start").alias("lo"), F.max("delivery_start").alias("hi"))
    years = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.year("lo") - 1, F.year("hi") + 1)).alias("year")
    )
    return holiday_calendar_for_years(years)


# ----------------------------------------------------------------- weather


def parse_weather_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly rows of accepted weather responses; rejected ones are quarantined with reasons."""
    rows, rejected = weather.parse_weather_responses(weather_responses(spark, data_dir))
    out = out_dir or new_output_dir(spark, "parse_weather_responses")
    write_table(rejected, f"{out}/rejected")
    return rows.select("response_id", "location", "ts", *weather.WEATHER_VARIABLES)


def weather_history_compaction(
    spark: SparkSession, data_dir: str, cut: str = "2024-06-01", out_dir: str | None = None
) -> DataFrame:
    """Weather history kept as monthly batches and folded into snapshots, before and after ``cut``.

    Batches arrive by the month of their request.  Each compaction writes one
    snapshot per location; readers see the same rows before and after it.
    """
    out = out_dir or new_output_dir(spark, "weather_history_compaction")
    parsed, _ = weather.parse_weather_responses(weather_responses(spark, data_dir))
    month = F.date_format("requested_at", "yyyy-MM")
    rows = write_and_read(parsed.withColumn("month", month), f"{out}/parsed", ["month"])
    table = weather.weather_history_table(f"{out}/history")
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())
    early = F.col("requested_at") < ts_literal(cut)
    for part in (early, ~early):
        for m in months:
            table.append(rows.where(part & (F.col("month") == m)), f"{m}-{'early' if part is early else 'late'}")
        table.compact(spark, partition_by=["location"])
    return table.snapshot(spark).select("location", "ts", *weather.WEATHER_VARIABLES, "response_id", "requested_at")


def weather_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: cleaned hours, hours without weather, locations, rejected responses."""
    responses = weather_responses(spark, data_dir)
    clean = _clean(spark, data_dir).select("area_code", "ts")
    wide = weather_by_area(responses)
    gaps = weather_gap_report(clean.join(wide, ["area_code", "ts"], "left"))
    _, rejected = weather.parse_weather_responses(responses)
    per_area = responses.groupBy("area_code").agg(
        F.count_distinct(weather.normalize_location("location")).alias("locations")
    )
    rejects = rejected.groupBy("area_code").agg(F.count(F.lit(1)).alias("rejected_responses"))
    return (
        gaps.join(per_area, "area_code", "left")
        .join(rejects, "area_code", "left")
        .select(
            "area_code",
            "hours",
            "hours_without_weather",
            F.coalesce("locations", F.lit(0)).cast("bigint").alias("locations"),
            F.coalesce("rejected_responses", F.lit(0)).cast("bigint").alias("rejected_responses"),
        )
    )


def covariate_correlation(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Per area: Pearson correlation of wind speed and wind output over hours with both.

    ``likely_misaligned`` flags an undefined or weak correlation.
    """
    responses = weather_responses(spark, data_dir)
    history = weather_history_from(responses)
    speed = history.join(weather.location_areas(responses).drop("slot"), "location").groupBy(
        "area_code", "ts"
    ).agg(F.avg("wind_speed_100m").alias("speed"))
    gen = market.rollup_generation(spark, data_dir).select("area_code", "ts", F.col("wind_mw").alias("output"))
    pairs = speed.join(gen, ["area_code", "ts"], "full")
    both = F.col("speed").isNotNull() & F.col("output").isNotNull()
    x = F.when(both, F.col("speed"))
    y = F.when(both, F.col("output"))
    stats = pairs.groupBy("area_code").agg(
        F.count_if(both).alias("pairs"),
        F.covar_samp(x, y).alias("__cov"),
        F.stddev_samp(x).alias("__sx"),
        F.stddev_samp(y).alias("__sy"),
    )
    r = F.when(F.col("pairs") >= 2, F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy")))
    return stats.select(
        "area_code",
        "pairs",
        r.alias("r"),
        (r.isNull() | (F.abs(r) < threshold)).alias("likely_misaligned"),
    )


def upsert_weather_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Weather history per location and hour, merged from the accepted responses.

    The accepted rows are merged into a stored history (see
    :func:`gridcast.sources.weather.weather_history_table`); a per-location
    manifest is written after the data.  Merging the same responses in any
    sequence of batches, or re-running a batch, gives the same table.
    """
    out = out_dir or new_output_dir(spark, "weather_history")
    responses = weather_responses(spark, data_dir)
    rows, _ = weather.parse_weather_responses(responses)
    table = weather.weather_history_table(f"{out}/history")
    table.append(rows, 0)
    current = table.read(spark).select("location", "ts", *weather.WEATHER_VARIABLES, "response_id")
    manifest = current.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    write_table(manifest, f"{out}/manifest")
    return current
