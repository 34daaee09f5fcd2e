"""Training jobs: select features, drop missing rows, split, fit and compare forecasters.

The default selection is the calendar group, the lag and rolling groups
(``lags``) and the lagged load, solar and wind covariates - 21 features.
One regressor is fitted for all areas together on the training split.
"""

from __future__ import annotations

import json
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import models, selection
from gridcast.plans import evaluation, features
from gridcast.plans.market import GENERATION_COLUMNS
from gridcast.session import new_output_dir, output_root, use_utc
from gridcast.sources import feature_store
from gridcast.sources.run_store import RunStore, new_run_id
from gridcast.sources.store import write_and_read

KEYS = ["area_code"]
TARGET = "price_eur_mwh"
TRAIN_END = "2023-12-31"
VAL_END = "2024-06-30"
DEFAULT_GROUPS = ("calendar", "lags")
DEFAULT_COLUMNS = ("load_mw_lag1h", "solar_mw_lag1h", "wind_mw_lag1h")


#: Lagged generation sources; an area that never reports one keeps its rows without it.
OPTIONAL_COLUMNS = tuple(f"{source}_lag1h" for source in GENERATION_COLUMNS)


class EmptyTrainingData(ValueError):
    """No rows are left to fit or evaluate on."""


def selected_features(
    table: DataFrame, groups=DEFAULT_GROUPS, columns=DEFAULT_COLUMNS
) -> list[str]:
    return selection.resolve_selection(selection.feature_groups(table), groups, columns)


def select_features(
    spark: SparkSession,
    data_dir: str,
    groups=DEFAULT_GROUPS,
    columns=DEFAULT_COLUMNS,
    table_dir: str | None = None,
) -> DataFrame:
    """The ordered feature columns a run trains on, with their position and group.

    Resolved from the column metadata of the stored table at ``table_dir``, or
    of the table that the landed feeds give; the order is the table's, whatever
    the request order.
    """
    if table_dir is None:
        table = features.feature_frame(spark, data_dir)
    else:
        table = feature_store.read_feature_table(spark, table_dir)
    groups_of = selection.feature_groups(table)
    chosen = selection.resolve_selection(groups_of, groups, columns)
    rows = [(c, i + 1, groups_of[c]) for i, c in enumerate(chosen)]
    return spark.createDataFrame(rows, "feature string, position int, feature_group string")


def drop_selected_nulls(
    spark: SparkSession, data_dir: str, groups=DEFAULT_GROUPS, columns=DEFAULT_COLUMNS
) -> DataFrame:
    """Feature rows whose target and selected features are all known; fails when none remain.

    The column of a generation source that an area never reports does not count as missing there.
    """
    table = features.feature_frame(spark, data_dir)
    kept = selection.drop_selected_nulls(table, selected_features(table, groups, columns), TARGET, OPTIONAL_COLUMNS)
    out = write_and_read(kept.select("area_code", "ts", TARGET), f"{new_output_dir(spark, 'drop_selected_nulls')}/rows")
    if out.isEmpty():
        raise selection.SelectionError("no feature row has every selected column")
    return out


def time_split(
    spark: SparkSession, data_dir: str, train_end: str = TRAIN_END, val_end: str = VAL_END
) -> DataFrame:
    """Every feature row labelled train, val or test by fixed UTC date bounds."""
    table = features.feature_frame(spark, data_dir)
    return selection.label_splits(table, train_end, val_end).select("area_code", "ts", "split")


def training_rows(
    table: DataFrame,
    groups=DEFAULT_GROUPS,
    columns=DEFAULT_COLUMNS,
    train_end: str = TRAIN_END,
    val_end: str = VAL_END,
) -> DataFrame:
    """Keys, split, target and the selected features of rows with none of them missing.

    The column of a generation source that an area never reports stays null there.
    """
    feats = selected_features(table, groups, columns)
    kept = selection.drop_selected_nulls(table, feats, TARGET, OPTIONAL_COLUMNS)
    labelled = selection.label_splits(kept, train_end, val_end)
    return labelled.select("area_code", "ts", "split", TARGET, *feats)


def training_set(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, **kw
) -> DataFrame:
    """Open the stored feature table, project the selection, drop missing rows, label splits."""
    table = features.read_feature_table(spark, data_dir, table_dir)
    return training_rows(table, **kw)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and time range per area and split after null dropping."""
    rows = training_rows(features.feature_frame(spark, data_dir))
    return selection.split_summary(rows, KEYS).select("area_code", "split", "rows", "first_ts", "last_ts")


# ------------------------------------------------------------------- models


def fit_on(rows: DataFrame, feats: list[str], **params) -> models.PipelineModel:
    """Regressor fitted on the training rows; validation rows decide the number of trees."""
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        raise EmptyTrainingData("no training rows to fit on")
    return models.fit_regressor(train, feats, TARGET, watch=rows.where(F.col("split") == "val"), **params)


def predictions(model, rows: DataFrame, split: str = "val") -> DataFrame:
    """``(area_code, ts, actual, prediction)`` of ``split`` rows with a finite prediction.

    Without a model there is no prediction and no row.
    """
    if model is None:
        return rows.limit(0).select("area_code", "ts", F.col(TARGET).alias("actual"), F.lit(None).cast("double").alias("prediction"))
    scored = models.predict(model, rows.where(F.col("split") == split))
    finite = F.col("prediction").isNotNull() & ~F.isnan("prediction")
    return scored.where(finite).select(
        "area_code", "ts", F.col(TARGET).alias("actual"), "prediction"
    )


def fitted_model(spark: SparkSession, data_dir: str, out: str, model_path: str | None = None, **params):
    """The saved model at ``model_path``, or one fitted on the training split and saved under ``out``.

    The saved pipeline's assembler stage carries the ordered feature names;
    they are also written as JSON beside it.  Returns ``(model, rows)`` with
    the selected rows of all splits, stored under ``out``; the model is None,
    with a warning, when there is no training row to fit on.
    """
    rows = write_and_read(training_rows(features.feature_frame(spark, data_dir)), f"{out}/training_rows")
    if model_path is not None:
        return models.load_model(model_path), rows
    feats = [c for c in rows.columns if c not in ("area_code", "ts", "split", TARGET)]
    try:
        model = fit_on(rows, feats, **params)
    except EmptyTrainingData:
        warnings.warn("no training rows: no model was fitted", stacklevel=2)
        return None, rows
    models.save_model(model, f"{out}/model")
    spark.createDataFrame([(json.dumps(feats),)], "feature_names string").coalesce(1).write.text(
        f"{out}/feature_names"
    )
    return models.load_model(f"{out}/model"), rows


def run_store(spark: SparkSession, store_dir: str | None = None) -> RunStore:
    """The store of past runs at ``store_dir``, by default the one below the shared output folder."""
    return RunStore(store_dir or f"{output_root(spark)}/run_store")


def save_run(spark: SparkSession, store: RunStore, model: models.PipelineModel, experiment: str, metrics: dict | None = None, kind: str = "gbt") -> str:
    """Save a fitted model under a new run id and record the run; returns the id."""
    run_id = new_run_id()
    models.save_model(model, store.fitted_path(run_id))
    params = {"train_end": TRAIN_END, "val_end": VAL_END, "n_features": len(models.model_features(model)), **models.settings(model)}
    store.record(spark, run_id, kind, experiment, params, metrics or {})
    return run_id


def fit_regressor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, store_dir: str | None = None
) -> DataFrame:
    """Fit the tree regressor on the training split and predict the validation split.

    The model is also recorded as a run, so that it can be judged later.
    """
    out = out_dir or new_output_dir(use_utc(spark), "fit_regressor")
    model, rows = fitted_model(spark, data_dir, out)
    if model is not None:
        save_run(spark, run_store(spark, store_dir), model, "fit_regressor")
    return predictions(model, rows, "val")


def feature_importances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """The feature importances of the saved or a newly fitted regressor, highest first."""
    out = out_dir or new_output_dir(use_utc(spark), "fit_regressor")
    model = models.load_model(model_path) if model_path else fitted_model(spark, data_dir, out)[0]
    if model is None:
        return spark.createDataFrame([], "feature string, importance double, rank int")
    return models.feature_importances(spark, model)


def model_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Test rows projected onto exactly the saved model's features, in its order."""
    out = out_dir or new_output_dir(use_utc(spark), "fit_regressor")
    model, rows = fitted_model(spark, data_dir, out, model_path)
    configured = [c for c in rows.columns if c not in ("area_code", "ts", "split", TARGET)]
    feats = (models.model_features(model) if model is not None else []) or configured
    missing = [c for c in feats if c not in rows.columns]
    if missing:
        raise KeyError(f"model features missing from the table: {missing}")
    return rows.where(F.col("split") == "test").select("area_code", "ts", TARGET, *feats)


def model_errors(pred: DataFrame, model_name: str) -> DataFrame:
    rows = pred.where(F.col("prediction").isNotNull())
    e = F.col("actual") - F.col("prediction")
    return rows.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")
    ).select(F.lit(model_name).alias("model"), "rows", "mae", "rmse")


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation error of the fitted regressor beside the persistence and seasonal-naive baselines."""
    out = out_dir or new_output_dir(use_utc(spark), "compare_models")
    model, rows = fitted_model(spark, data_dir, out)
    gbt = predictions(model, rows, "val")
    naive = write_and_read(evaluation.naive_forecasts(spark, data_dir), f"{out}/naive_forecasts")
    persistence = naive.select("area_code", "ts", "actual", F.col("persistence").alias("prediction"))
    seasonal = naive.select("area_code", "ts", "actual", F.col("seasonal_naive").alias("prediction"))
    return (
        model_errors(gbt, "gbt")
        .unionByName(model_errors(persistence, "persistence"))
        .unionByName(model_errors(seasonal, "seasonal_naive"))
    )


def tune_regressor(
    spark: SparkSession,
    data_dir: str,
    depths=(4, 6),
    step_sizes=(0.05, 0.2),
    tree_counts=(20, 40),
    out_dir: str | None = None,
) -> DataFrame:
    """Search tree depth, learning rate and tree count by validation MAE; keep the best model.

    One fit per depth and learning rate gives the error of every tree count,
    as boosting only adds trees.  Returns one row per candidate with its
    validation MAE and ``best``; the best model is saved under ``out/best_model``.
    """
    out = out_dir or new_output_dir(use_utc(spark), "tune_regressor")
    rows = write_and_read(training_rows(features.feature_frame(spark, data_dir)), f"{out}/training_rows")
    feats = [c for c in rows.columns if c not in ("area_code", "ts", "split", TARGET)]
    val = rows.where(F.col("split") == "val")
    results = []
    if not rows.where(F.col("split") == "train").isEmpty():
        known = not val.isEmpty()
        for depth in depths:
            for step in step_sizes:
                model = fit_on(rows, feats, maxDepth=depth, stepSize=step, maxIter=max(tree_counts))
                errors = models.errors_by_tree_count(model, val, TARGET) if known else None
                results += [(depth, float(step), n, errors[n - 1] if errors else None) for n in tree_counts]
    best = min((r for r in results if r[3] is not None), key=lambda r: r[3], default=None)
    if best is not None:
        models.save_model(fit_on(rows, feats, maxDepth=best[0], stepSize=best[1], maxIter=best[2]), f"{out}/best_model")
    return spark.createDataFrame(
        [(*r, r == best) for r in results], "max_depth int, step_size double, max_iter int, val_mae double, best boolean"
    )
