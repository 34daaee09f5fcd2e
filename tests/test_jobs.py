"""Job-level checks on the landed tables where no exact SQL states the answer."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from gridcast.operators import features as fx
from gridcast.operators import selection
from gridcast.plans import evaluation, features, market, runs, serving, training
from gridcast.sources import feature_store


def rank_ok(values, estimate, q, tol):
    """``estimate`` is a value of the series whose rank lies within tol * n of ceil(q * n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n


def test_approx_price_quantiles_are_within_rank_error(spark, sf01):
    got = {r["area_code"]: r for r in evaluation.approx_price_quantiles(spark, sf01).collect()}
    prices = market.price_grid(spark, sf01).where(F.col("price_eur_mwh").isNotNull())
    for area, row in got.items():
        vals = [r[0] for r in prices.where(F.col("area_code") == area).select("price_eur_mwh").collect()]
        assert row["n"] == len(vals)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert rank_ok(vals, row[name], q, 0.01)
        assert row["p05"] <= row["p50"] <= row["p95"]


def test_approx_residual_edges_are_within_rank_error(spark, sf01):
    edges = evaluation.approx_residual_quantile_edges(spark, sf01).collect()
    pred = evaluation.baseline_seasonal_naive(spark, sf01).withColumn("r", F.col("actual") - F.col("prediction"))
    for area in {e["area_code"] for e in edges}:
        vals = [r[0] for r in pred.where(F.col("area_code") == area).select("r").collect()]
        mine = sorted((e["j"], e["edge"]) for e in edges if e["area_code"] == area)
        assert [j for j, _ in mine] == [1, 2, 3, 4]
        assert all(a[1] <= b[1] for a, b in zip(mine, mine[1:]))
        for j, edge in mine:
            assert rank_ok(vals, edge, j / 5, 0.01)


def outage(feed, hour_col, start, end):
    return feed.where(~F.col(hour_col).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def test_refresh_equals_full_rebuild(spark, sf01, scratch_dir):
    # One area's prices are missing around the cut, two hours of them before it: filled at first,
    # but part of a long gap once the later hours are known.
    for table in ("price_feed", "load_feed", "unit_generation", "weather_responses", "areas", "holiday_days"):
        df = spark.read.parquet(f"{sf01}/{table}.parquet")
        if table == "price_feed":
            area = features.feature_frame(spark, sf01).agg(F.min("area_code")).first()[0]
            gone = outage(df, "delivery_start", "2024-05-31 22:00:00", "2024-06-01 05:00:00")
            df = gone.where(F.col("area_code") == area).union(df.where(F.col("area_code") != area))
        df.write.parquet(f"{scratch_dir}/landed/{table}.parquet")
    landed, definition = f"{scratch_dir}/landed", features.DEFAULT_LAYOUT.definition()
    before = features.features_before(spark, landed, "2024-06-01")
    feature_store.write_feature_table(before, f"{scratch_dir}/v1", definition)
    files = sorted(os.listdir(f"{scratch_dir}/v1/data"))
    merged = features.refresh_stored_table(spark, landed, f"{scratch_dir}/v1", f"{scratch_dir}/v2")
    again = features.refresh_stored_table(spark, landed, f"{scratch_dir}/v2", f"{scratch_dir}/v3")
    full = features.feature_frame(spark, landed)
    new = spark.read.parquet(f"{scratch_dir}/v2/data")
    assert before.exceptAll(full).count() == 2  # the two hours filled before the cut
    for version in (merged, again):
        assert version.columns == full.columns
        assert version.exceptAll(full).count() == 0 and full.exceptAll(version).count() == 0
    assert new.agg(F.min("ts")).first()[0] >= dt.datetime(2024, 5, 31) and sorted(os.listdir(f"{scratch_dir}/v1/data")) == files


def test_tables_without_a_block_lack_its_columns(spark, sf01, scratch_dir):
    layout = features.FeatureLayout(blocks=("calendar", "lag", "rolling"), lags=(1, 24), rolling_windows=(12,))
    table = features.build_feature_table(spark, sf01, scratch_dir, layout)
    assert table.columns[4:] == [*fx.CALENDAR_COLUMNS, "lag_1h", "lag_24h", "rolling_mean_12h", "rolling_std_12h"]
    chosen = training.select_features(spark, sf01, ["lags"], [], f"{scratch_dir}/features").collect()
    assert [r["feature"] for r in chosen] == ["lag_1h", "lag_24h", "rolling_mean_12h", "rolling_std_12h"]
    with pytest.raises(selection.SelectionError):
        training.select_features(spark, sf01, ["weather"], [], f"{scratch_dir}/features")


def test_saved_models_are_reopened_and_reproducible(spark, sf01, scratch_dir):
    def as_dict(df):
        return {(r["area_code"], r["ts"]): r["prediction"] for r in df.collect()}

    first = as_dict(training.fit_regressor(spark, sf01, f"{scratch_dir}/a"))
    model_path = f"{scratch_dir}/a/model"
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = as_dict(training.fit_regressor(spark, sf01, f"{scratch_dir}/b"))
        assert again.keys() == first.keys() and all(abs(again[k] - first[k]) < 1e-9 for k in first)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    scores = serving.score_batch(spark, sf01, f"{scratch_dir}/s", model_path)
    assert scores.count() > 0 and spark.read.parquet(f"{scratch_dir}/s/rejected").count() > 0
    shares = training.feature_importances(spark, sf01, model_path=model_path).collect()
    assert abs(sum(r["importance"] for r in shares) - 1) < 1e-6 and [r["rank"] for r in shares] == list(range(1, 22))
    rows = training.model_input(spark, sf01, f"{scratch_dir}/i", model_path)
    assert rows.columns[3:] == [r["feature"] for r in training.select_features(spark, sf01).orderBy("position").collect()]
    errors = runs.evaluate_forecast(spark, sf01, "val", f"{scratch_dir}/e", model_path)
    mae = {r["area_code"]: r["value"] for r in errors.where("metric = 'mae'").collect()}
    assert mae and os.listdir(f"{scratch_dir}/e").count("model") == 0


def test_training_job_and_search(spark, sf01, scratch_dir):
    table = runs.train_forecaster(spark, sf01, f"{scratch_dir}/t").collect()
    assert {r["model"] for r in table} == {"gbt", "persistence", "seasonal_naive"} and len({r["run_id"] for r in table}) == 3
    found = training.tune_regressor(spark, sf01, depths=(2, 3), step_sizes=(0.1, 0.3), tree_counts=(2, 5), out_dir=f"{scratch_dir}/u").collect()
    best = [r for r in found if r["best"]]
    assert len(found) == 8 and len(best) == 1 and best[0]["val_mae"] == min(r["val_mae"] for r in found)


def test_run_results_hold_only_the_latest_recording(spark, sf01, sf001, scratch_dir):
    assert runs.write_run_results(spark, sf01, "r", results_root=scratch_dir).count() > 0
    second = runs.write_run_results(spark, sf001, "r", results_root=scratch_dir)
    areas = {r[0] for r in market.clean_market_table(spark, sf001).select("area_code").distinct().collect()}
    assert {r["area_code"] for r in second.collect()} <= areas


def test_regressor_beats_persistence(spark, sf01, scratch_dir):
    out = training.compare_models(spark, sf01, scratch_dir)
    maes = {r["model"]: r["mae"] for r in out.collect()}
    assert maes["gbt"] < maes["persistence"]


def test_feature_table_round_trip(spark, sf01, scratch_dir):
    stored = features.build_feature_table(spark, sf01, scratch_dir)
    assert stored.columns == list(features.DEFAULT_LAYOUT.column_specs())
    assert stored.count() == market.clean_market_table(spark, sf01).count()
    assert all(f.metadata.get("role") for f in stored.schema.fields)
