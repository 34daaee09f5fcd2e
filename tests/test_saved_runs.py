"""Saved runs, the day-ahead origin law and the live error stream."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridcast.operators import baselines, scoring, series
from gridcast.plans import day_ahead, runs
from tests.helpers import T0, hours

T = dt.datetime(2024, 1, 1)


def test_remembered_season_repeats_like_the_forecast(spark):
    rows = [(a, t, float(i * i % 97)) for a, n in (("A", 500), ("B", 250)) for i, t in enumerate(hours(n, T0)) if i % 11]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, y double")
    end = "2024-01-09"
    want = baselines.naive_forecasts(df, ["k"], "ts", "y", end, "2025-01-01", 168)
    later = df.where(F.col("ts") >= F.lit(end).cast("timestamp_ntz"))
    for season, name in ((1, "persistence"), (168, "seasonal_naive")):
        got = baselines.repeat_season(later, baselines.last_season(df, ["k"], "ts", "y", end, season), ["k"], "ts")
        assert sorted(got.select("k", "ts", "prediction").collect()) == sorted(want.select("k", "ts", name).collect())


def test_leaderboard_ranks_and_records(spark, sf001, scratch_dir):
    first, second = (runs.model_leaderboard(spark, sf001, scratch_dir).collect() for _ in range(2))
    plain = lambda table: sorted((r["series"], r["rank"], r["model_kind"] or "", r["val_mae"], r["is_new"]) for r in table)
    assert plain(first) == plain(second)
    for s in {r["series"] for r in first}:
        rows = sorted((r for r in first if r["series"] == s), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r["val_mae"], r["is_new"], r["model_kind"] if r["is_new"] else r["run_id"]) for r in rows]
        assert keys == sorted(keys)
    new = {r["run_id"] for r in first if r["is_new"]}
    listed = {r["run_id"] for r in runs.compare_runs(spark, sf001, tags={}, limit=10_000, store_dir=scratch_dir).collect()}
    assert new and new <= listed and not new & {r["run_id"] for r in second}


def test_day_ahead_features_know_nothing_from_their_origin_on(spark):
    origin = T + dt.timedelta(days=9)

    def features(change):
        rows = [("A", t, 50.0 + i % 24 + (change if t >= origin else 0.0), 9.0, i % 5.0, None) for i, t in enumerate(hours(240, T)) if i != 216]
        clean = spark.createDataFrame(rows, "area_code string, ts timestamp_ntz, price_eur_mwh double, load_mw double, wind_mw double, solar_mw double")
        known, names = day_ahead.origin_features(clean)
        return known.where(F.col("origin") == F.lit(origin)).select("ts", "step", *names).orderBy("ts").collect()

    day = features(0.0)
    assert day == features(777.0) and [r["step"] for r in day] == list(range(2, 25))
    assert {r["last_price"] for r in day} == {73.0} and len({r["mean_24"] for r in day}) == 1


def made_up_request(request_id, row_no, hour, stamp=None, area="A", **changes):
    """A made-up scoring row."""
    body = {f: 1 for f in scoring.MODEL_FEATURES} | {"hour": hour} | ({"timestamp": stamp} if stamp else {}) | changes
    return (request_id, row_no, area, T, json.dumps(body))
