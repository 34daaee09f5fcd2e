"""Run records: storing evaluation results with provenance, and comparing past runs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.time import ts_literal
from gridcast.operators import baselines, metrics, provenance, residuals, selection
from gridcast.operators.ranking import number_rows
from gridcast.plans import evaluation, features, training
from gridcast.session import new_output_dir, output_root, use_utc
from gridcast.sources import results
from gridcast.sources.run_store import RunStore, new_run_id
from gridcast.sources.store import write_and_read, write_table
from gridcast.sources.tables import read_table

KEYS = ["area_code"]
TARGET = "price_eur_mwh"
#: Seasons, in rows, of the naive forecasters.
BASELINE_SEASONS = {"persistence": 1, "seasonal_naive": 168}
SEASON_COLUMNS = "area_code string, place bigint, places bigint, value double"
RUN_METRICS = ["mae", "rmse", "r2", "smape", "rmae"]


def split_forecasts(
    series: DataFrame, split: str, train_end: str, val_end: str, season: int = 168
) -> DataFrame:
    """Seasonal-naive forecasts of ``split`` rows: the training season repeated from the
    first row of the split (the cycle restarts at the first scored row)."""
    if split == "val":
        f = baselines.naive_forecasts(series, KEYS, "ts", TARGET, train_end, val_end, season)
        return f.select("area_code", "ts", "actual", F.col("seasonal_naive").alias("prediction"))
    # The later split is scored as if it directly followed training: drop the
    # rows in between and let every row after training count as scored.
    label = baselines.split_label("ts", train_end, val_end)
    shifted = series.where((label == "train") | (label == split))
    f = baselines.naive_forecasts(shifted, KEYS, "ts", TARGET, train_end, "9999-12-31", season)
    return f.select("area_code", "ts", "actual", F.col("seasonal_naive").alias("prediction"))


def split_metrics(pred: DataFrame, train_rows: DataFrame, period: int = 168) -> DataFrame:
    point = metrics.accuracy_metrics(pred, KEYS)
    scaled = metrics.scaled_errors(pred, train_rows, KEYS, period=period).select("area_code", "rmae")
    return point.join(scaled, "area_code", "left")


def write_run_results(
    spark: SparkSession,
    data_dir: str,
    run_id: str = "seasonal-naive-baseline",
    train_end: str = evaluation.TRAIN_END,
    val_end: str = evaluation.VAL_END,
    results_root: str | None = None,
) -> DataFrame:
    """Record the seasonal-naive run's metrics per split, area and metric.

    Appends to the shared results table (one long row per run, split, area
    and metric; null values stay null) and records, per split and area, the
    row counts and the content fingerprints of the three feeds it read.
    Returns the run's rows as stored.
    """
    spark = use_utc(spark)
    root = results_root or f"{output_root(spark)}/results"
    series = evaluation.price_rows(spark, data_dir)
    series.persist()
    train_rows = series.where(F.col("ts") < F.lit(train_end).cast("timestamp_ntz")).select(
        "area_code", "ts", F.col(TARGET).alias("actual")
    )
    frames = []
    counts = []
    for split in ("val", "test"):
        pred = split_forecasts(series, split, train_end, val_end)
        wide = split_metrics(pred, train_rows)
        frames.append(results.long_metrics(wide, run_id, split, RUN_METRICS))
        counts.append(wide.select(F.lit(split).alias("split"), "area_code", F.col("n").alias("rows")))
    batch = f"{run_id}-{uuid.uuid4().hex}"
    long = frames[0].unionByName(frames[1])
    results.record(results.results_table(root), long, batch)
    params = json.dumps({"model": "seasonal_naive", "season": 168, "train_end": train_end, "val_end": val_end})
    split_rows = counts[0].unionByName(counts[1])
    prov = None
    for feed in ("price_feed", "load_feed", "unit_generation"):
        digest = provenance.content_fingerprint(read_table(spark, data_dir, feed), KEYS).select(
            "area_code", F.col("row_count").alias("input_rows"), F.col("digest").alias("input_digest")
        )
        part = split_rows.join(digest, "area_code", "left").select(
            F.lit(run_id).alias("run_id"), "split", "area_code", "rows", F.lit(feed).alias("input"),
            "input_rows", "input_digest", F.lit(params).alias("params"),
        )
        prov = part if prov is None else prov.unionByName(part)
    results.record(results.provenance_table(root), prov, batch)
    series.unpersist()
    stored = results.run_rows(spark, results.results_table(root), run_id, batch)
    return stored.select("run_id", "split", "area_code", "metric", "value")


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    tags: dict[str, str] | None = None,
    limit: int = 50,
    store_dir: str | None = None,
) -> DataFrame:
    """Past runs newest first with name, key parameters and metrics (at most ``limit``).

    Runs recorded in the run store at ``store_dir`` are listed too when it is given.

    A given ``run_id`` wins over tag filters; tag filters are all required
    (default: the hub area's series).
    """
    runs = read_table(use_utc(spark), data_dir, "model_runs")
    if store_dir is not None:
        recorded = RunStore(store_dir).runs(spark)
        runs = runs.select(*recorded.columns).unionByName(recorded)
    if run_id is not None:
        chosen = runs.where(F.col("run_id") == run_id)
    else:
        filters = {"series": "10ZHUB0000000C"} if tags is None else tags
        cond = F.lit(True)
        for k, v in filters.items():
            cond = cond & (F.col("tags")[k] == F.lit(v))
        chosen = runs.where(cond)
    params = ["n_estimators", "max_depth", "learning_rate", "feature_groups"]
    mets = ["val_mae", "val_rmse", "val_smape", "val_r2"]
    return (
        chosen.select(
            "run_id",
            F.coalesce("run_name", "run_id").alias("name"),
            "started_at",
            *[F.col("params")[p].alias(p) for p in params],
            *[F.round(F.col("metrics")[m], 4).alias(m) for m in mets],
        )
        .orderBy(F.col("started_at").desc(), F.col("run_id"))
        .limit(limit)
    )


def evaluate_forecast(
    spark: SparkSession,
    data_dir: str,
    split: str = "val",
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score a split with a saved regressor, compute metrics and residual breakdowns, store them.

    Without a ``model_path`` the regressor is fitted and saved first.

    Writes metrics (long form, keyed by split), the category, quantile and
    direction breakdowns and the residual band under the run's folder and
    returns the long metric rows.
    """
    spark = use_utc(spark)
    out = out_dir or new_output_dir(spark, "evaluate_forecast")
    model, rows = training.fitted_model(spark, data_dir, out, model_path)
    if model is None:
        raise training.EmptyTrainingData("no model to evaluate: the feature table has no training row")
    pred = training.predictions(model, rows, split)
    pred.persist()
    train_rows = rows.where(F.col("split") == "train").select("area_code", "ts", F.col(TARGET).alias("actual"))
    run_id = out.rstrip("/").rsplit("/", 1)[-1]
    long = results.long_metrics(split_metrics(pred, train_rows), run_id, split, RUN_METRICS)
    write_table(long, f"{out}/metrics")
    cal = evaluation.with_calendar(spark, data_dir, pred)
    write_table(residuals.residual_by_category(cal, KEYS), f"{out}/residual_by_category")
    write_table(residuals.residual_by_quantile(pred, KEYS), f"{out}/residual_by_quantile")
    write_table(residuals.residual_by_direction(pred, KEYS), f"{out}/residual_by_direction")
    write_table(residuals.residual_band(pred, KEYS), f"{out}/residual_band")
    pred.unpersist()
    return spark.read.parquet(f"{out}/metrics")


def save_baselines(spark: SparkSession, store: RunStore, prices: DataFrame, experiment: str, errors: dict[str, dict] | None = None) -> dict[str, str]:
    """Save what both naive forecasters remember of the training prices as runs; returns their ids by class."""
    ids = {}
    for kind, season in BASELINE_SEASONS.items():
        ids[kind] = new_run_id()
        write_table(baselines.last_season(prices, KEYS, "ts", TARGET, training.TRAIN_END, season), store.fitted_path(ids[kind]))
        params = {"train_end": training.TRAIN_END, "val_end": training.VAL_END, "season": season}
        store.record(spark, ids[kind], kind, experiment, params, (errors or {}).get(kind, {}))
    return ids


def train_forecaster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Whole training job: features, selection, split, regressor and both baselines, comparison,
    run records and the saved models.

    Stores the feature table and, in the run store, each fitted model with its
    validation metrics; returns the comparison with each model's run id.
    """
    spark = use_utc(spark)
    out = out_dir or new_output_dir(spark, "train_forecaster")
    store = training.run_store(spark, store_dir)
    stored = features.build_feature_table(spark, data_dir, f"{out}/feature_table")
    rows = write_and_read(training.training_rows(stored), f"{out}/training_rows")
    feats = [c for c in rows.columns if c not in ("area_code", "ts", "split", TARGET)]
    try:
        model = training.fit_on(rows, feats)
    except training.EmptyTrainingData:
        model = None
    prices = write_and_read(stored.select("area_code", "ts", TARGET), f"{out}/prices")
    naive = write_and_read(
        baselines.naive_forecasts(prices, KEYS, "ts", TARGET, training.TRAIN_END, training.VAL_END), f"{out}/naive_forecasts"
    )
    preds = {
        "gbt": training.predictions(model, rows, "val"),
        **{kind: naive.select("area_code", "ts", "actual", F.col(kind).alias("prediction")) for kind in BASELINE_SEASONS},
    }
    errors = {kind: training.model_errors(pred, kind).first() for kind, pred in preds.items()}
    val_errors = {kind: {"val_mae": e["mae"], "val_rmse": e["rmse"]} for kind, e in errors.items()}
    run_ids = save_baselines(spark, store, prices, "train_forecaster", val_errors)
    if model is not None:
        run_ids["gbt"] = training.save_run(spark, store, model, "train_forecaster", val_errors["gbt"])
    train_rows = rows.where(F.col("split") == "train").select("area_code", "ts", F.col(TARGET).alias("actual"))
    for kind, run_id in run_ids.items():
        wide = split_metrics(preds[kind].where(F.col("prediction").isNotNull()), train_rows)
        results.record(results.results_table(store.root), results.long_metrics(wide, run_id, "val", RUN_METRICS), run_id)
    table = [(kind, run_ids.get(kind), e["rows"], e["mae"], e["rmse"]) for kind, e in errors.items()]
    comparison = spark.createDataFrame(table, "model string, run_id string, rows bigint, mae double, rmse double")
    return write_and_read(comparison, f"{out}/comparison")


def score_saved_runs(
    spark: SparkSession,
    data_dir: str,
    run_ids: Sequence[str] | None = None,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Reopen the models of past runs and score each on the test split; nothing is fitted.

    Without ``run_ids`` the latest saved run of each model class is scored; an
    id without a saved model is an error, and so is a feature that a model
    needs but the table lacks.  Naive forecasters repeat what they remember of
    the training prices from each area's first test row on.  The metrics are
    also stored with each run, under the split ``test``.
    """
    spark = use_utc(spark)
    store = training.run_store(spark, store_dir)
    out = out_dir or new_output_dir(spark, "score_saved_runs")
    kinds = store.saved_kinds(spark, run_ids)
    scored = [spark.createDataFrame([], "run_id string, model string, area_code string, ts timestamp_ntz, actual double, prediction double")]
    if kinds:
        table = write_and_read(features.feature_frame(spark, data_dir), f"{out}/features", KEYS)
        prices = table.where(F.col("ts") >= ts_literal(training.VAL_END)).select("area_code", "ts", F.col(TARGET).alias("actual"))
    for run_id, kind in kinds.items():
        if kind in BASELINE_SEASONS:
            remembered = spark.read.schema(SEASON_COLUMNS).parquet(store.fitted_path(run_id))
            pred = baselines.repeat_season(prices, remembered, KEYS, "ts", 0.0 if kind == "seasonal_naive" else None)
        else:
            model = training.models.load_model(store.fitted_path(run_id))
            rows = training.training_rows(table, groups=(), columns=training.models.model_features(model))
            pred = training.predictions(model, rows, "test")
        scored.append(pred.select(F.lit(run_id).alias("run_id"), F.lit(kind).alias("model"), "area_code", "ts", "actual", "prediction"))
    rows = write_and_read(reduce(DataFrame.unionByName, scored).where(F.col("prediction").isNotNull()), f"{out}/predictions")
    wide = write_and_read(metrics.accuracy_metrics(rows, ["run_id", "model", "area_code"]).withColumnRenamed("n", "rows"), f"{out}/scores")
    point = ["mae", "rmse", "r2", "smape"]
    long = wide.unpivot(["run_id", "area_code"], point, "metric", "value").withColumn("split", F.lit("test"))
    results.record(results.results_table(store.root), long, uuid.uuid4().hex)
    return wide.select("run_id", "model", "area_code", "rows", *point)


ABLATION_ARMS = (
    ("calendar",),
    ("calendar", "weather"),
    ("calendar", "lags"),
    ("calendar", "weather", "lags"),
    ("calendar", "weather", "lags", "availability_lag"),
)


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    arms: Sequence[Sequence[str]] = ABLATION_ARMS,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the regressor on each arm's feature groups and compare validation errors.

    The feature table is computed and stored once; each arm reads its own
    columns and complete rows from it.  An arm without training or validation
    rows has no error but is reported.  Every arm is recorded as a run.
    """
    spark = use_utc(spark)
    store = training.run_store(spark, store_dir)
    out = out_dir or new_output_dir(spark, "feature_ablation")
    table = selection.label_splits(features.feature_frame(spark, data_dir), training.TRAIN_END, training.VAL_END)
    table = write_and_read(table.where("split <> 'test'"), f"{out}/features")
    report = []
    for groups in arms:
        feats = training.selected_features(table, groups, ())
        rows = selection.drop_selected_nulls(table, feats, TARGET).select("area_code", "ts", "split", TARGET, *feats)
        counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
        sizes = {f"{split}_rows": counts.get(split, 0) for split in ("train", "val")}
        settings = {"feature_groups": ",".join(groups), "n_features": len(feats), **sizes}
        errors = {}
        if all(sizes.values()):
            model = training.fit_on(rows, feats)
            scored = training.model_errors(training.predictions(model, rows, "val"), "gbt").first()
            errors = {"val_mae": scored["mae"], "val_rmse": scored["rmse"]}
            settings |= training.models.settings(model)
        store.record(spark, new_run_id(), "gbt", "feature_ablation", settings, errors, saved=False)
        report.append(("+".join(groups), len(feats), *sizes.values(), errors.get("val_mae"), errors.get("val_rmse")))
    return spark.createDataFrame(report, "arm string, features int, train_rows bigint, val_rows bigint, val_mae double, val_rmse double")


def model_leaderboard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Record a run of each naive forecaster per area and rank them with the finished past runs of the same series.

    Runs rank by validation error; of equal ones, past runs come first.  The
    new runs join the run store with their settings, metrics and row counts,
    where :func:`compare_runs` finds them.
    """
    spark = use_utc(spark)
    store = training.run_store(spark, store_dir)
    out = out_dir or new_output_dir(spark, "model_leaderboard")
    frame = baselines.naive_frame(evaluation.price_rows(spark, data_dir), KEYS, "ts", TARGET, training.TRAIN_END, training.VAL_END)
    frame = write_and_read(frame, f"{out}/forecasts")
    counts = frame.groupBy(*KEYS).agg(*[F.count_if(F.col("split") == s).cast("string").alias(f"{s}_rows") for s in ("train", "val")])
    long = frame.where(F.col("split") == "val").unpivot(["area_code", "actual"], list(BASELINE_SEASONS), "kind", "prediction")
    errors = metrics.accuracy_metrics(long.where(F.col("prediction").isNotNull()), ["area_code", "kind"])
    settings = {"train_end": training.TRAIN_END, "val_end": training.VAL_END, "target_col": TARGET}
    pairs = [part for name, value in settings.items() for part in (F.lit(name), F.lit(value))]
    new = errors.join(counts, KEYS).where(F.col("mae").isNotNull() & ~F.isnan("mae")).select(
        F.replace(F.uuid(), F.lit("-"), F.lit("")).alias("run_id"),
        F.concat_ws("/", F.lit("model_leaderboard"), "area_code", "kind").alias("run_name"),
        F.lit("model_leaderboard").alias("experiment"),
        F.current_timestamp().cast("timestamp_ntz").alias("started_at"),
        F.lit("FINISHED").alias("status"),
        F.create_map(F.lit("series"), "area_code", F.lit("model_kind"), "kind").alias("tags"),
        F.create_map(*pairs, F.lit("train_rows"), "train_rows", F.lit("val_rows"), "val_rows").alias("params"),
        F.create_map(*[part for m in ("mae", "rmse", "smape", "r2") for part in (F.lit(f"val_{m}"), F.col(m))]).alias("metrics"),
    )
    new = write_and_read(new, f"{out}/new_runs")
    store.append(new)
    past = read_table(spark, data_dir, "model_runs").where("status = 'FINISHED'")
    entries = [
        runs.select(
            F.col("tags")["series"].alias("series"), "run_id", F.col("tags")["model_kind"].alias("model_kind"),
            F.col("metrics")["val_mae"].alias("val_mae"), F.lit(is_new).alias("is_new"),
        )
        for runs, is_new in ((past, False), (new, True))
    ]
    usable = F.col("series").isNotNull() & F.col("val_mae").isNotNull() & ~F.isnan("val_mae")
    entered = write_and_read(entries[0].unionByName(entries[1]).where(usable), f"{out}/entries")
    ties = ["is_new", F.when(F.col("is_new"), F.col("model_kind")).otherwise(F.col("run_id"))]
    return number_rows(entered, ["series"], "val_mae", ties).select("series", "rank", "run_id", "model_kind", "val_mae", "is_new")
