"""Download planning, hour-exact and daily tables, forecast comparison and log compaction."""

import datetime as dt
import math
import random

import pytest

from gridcast.operators import metrics, provenance
from gridcast.plans import evaluation, features, market
from gridcast.sources import feature_store

HOUR = dt.timedelta(hours=1)
T = dt.datetime(2023, 12, 30)


def test_backfill_plan_covers_each_missed_hour_once(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        start = T + rng.randint(0, 300) * HOUR + dt.timedelta(minutes=rng.choice([0, 0, 30]))
        end = start + rng.randint(-2, 15) * HOUR
        rows.append((i, rng.choice(["price", "load"]), rng.choice(["A", " a ", "B"]), start, end, rng.choice([["x"], ["y", None], ["x", "Y"], []])))
    df = spark.createDataFrame(rows, "request_id long, feed string, subject string, range_start timestamp_ntz, range_end timestamp_ntz, variables array<string>")
    wanted = {}
    for i, feed, subject, start, end, _ in rows:
        hour, last = (t.replace(minute=0) for t in (start, end))
        while start <= end and hour <= last:
            wanted.setdefault((feed, subject.strip().lower(), hour), set()).add(i)
            hour += HOUR
    seen = {}
    for piece in provenance.backfill_plan(df).collect():
        assert piece["range_start"].year == piece["range_end"].year
        hour, ids = piece["range_start"], set()
        while hour <= piece["range_end"]:
            key = (piece["feed"], piece["subject"], hour)
            assert key not in seen
            seen[key] = piece["range_start"]
            ids |= wanted[key]
            hour += HOUR
        assert piece["requests"] == len(ids)
        assert {v for i in ids for v in rows[i][5] if v} <= set(piece["variables"])
    assert seen.keys() == wanted.keys()
    for (feed, subject, hour), start in seen.items():  # neighbouring hours of a year share a piece
        before = seen.get((feed, subject, hour - HOUR))
        assert before is None or before == start or hour == dt.datetime(2024, 1, 1)


def test_hour_exact_lags_and_windows(spark, sf001, sf01, scratch_dir):
    rows = {(r["area_code"], r["ts"]): r for r in market.hour_exact_features(spark, sf001, out_dir=scratch_dir).collect()}
    price = {k: r["price_eur_mwh"] for k, r in rows.items()}
    assert any(p is None for p in price.values())
    for (area, ts), r in random.Random(1).sample(sorted(rows.items()), 300):
        assert all(r[f"lag_{p}h"] == price.get((area, ts - p * HOUR)) for p in (1, 2, 3, 24, 48, 168))
        window = [p for p in (price.get((area, ts - k * HOUR)) for k in range(24)) if p is not None]
        mean = sum(window) / len(window) if window else None
        assert r["rolling_mean_24h"] == pytest.approx(mean) if window else r["rolling_mean_24h"] is None
        assert (r["rolling_std_24h"] is None) == (len(window) < 2)
    clean = market.clean_market_table(spark, sf01)
    kept = market.hour_exact_features(spark, sf01).select(*clean.columns)
    assert clean.count() > 0 and clean.select("area_code", "ts", "price_eur_mwh", "is_imputed").exceptAll(kept.select("area_code", "ts", "price_eur_mwh", "is_imputed")).count() == 0


def test_daily_and_weekly_tables(spark, sf001, scratch_dir):
    prices = [r for r in market.price_grid(spark, sf001).collect() if r["price_eur_mwh"] is not None]
    days = {}
    for r in prices:
        days.setdefault((r["area_code"], r["ts"].date()), []).append(r["price_eur_mwh"])
    table = features.daily_feature_table(spark, sf001, out_dir=scratch_dir)
    assert table.columns[-7:] == ["lag_1h", "lag_7h", "lag_14h", "rolling_mean_7h", "rolling_std_7h", "rolling_mean_28h", "rolling_std_28h"]
    written = feature_store.read_manifest(spark, f"{scratch_dir}/features")["definition"]
    assert written["resolution"] == "daily" and list(written["blocks"]) == ["calendar", "lag", "rolling"]
    assert (written["blocks"]["lag"]["periods"], written["blocks"]["rolling"]["windows"]) == ([1, 7, 14], [7, 28])
    rows = {(r["area_code"], r["ts"].date()): r for r in table.collect()}
    for key, r in rows.items():
        assert r["is_imputed"] == (key not in days)
        if key in days:
            assert r["price_eur_mwh"] == pytest.approx(sum(days[key]) / len(days[key]))
        assert r["hour"] == 0 and r["day_of_week"] == key[1].weekday()
    assert days.keys() <= rows.keys()
    weekly = features.FeatureLayout(("calendar", "lag"), lags=(1,), resolution="weekly")
    assert {r["ts"].weekday() for r in features.daily_feature_table(spark, sf001, weekly).collect()} == {6}
    for bad in ({"resolution": "monthly"}, {"blocks": ("tides",)}, {"lags": (0,)}):
        with pytest.raises(ValueError):
            features.FeatureLayout(**bad)


def test_forecast_comparison(spark, sf01):
    rng = random.Random(2)
    series = {"good": 0.2, "equal": 1.0, "bad": 5.0}
    rows = [(k, T + i * HOUR, 0.0, rng.gauss(0, s), rng.gauss(0, 1)) for k, s in series.items() for i in range(400)]
    rows += [("short", T + i * HOUR, 0.0, 1.0 + i, 0.0) for i in range(24)] + [("same", T + i * HOUR, 0.0, 2.0, 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, actual double, a double, b double")
    got = {r["k"]: r for r in metrics.error_difference_test(df, ["k"], "ts", "a", "b").collect()}
    assert {k: r["better"] for k, r in got.items()} == {"good": "a", "equal": "neither", "bad": "b", "short": "neither", "same": "neither"}
    assert got["short"]["statistic"] is None and got["same"]["statistic"] is None
    d = [abs(a) - abs(b) for k, _, _, a, b in rows if k == "good"]
    n, m = len(d), sum(d) / len(d)
    c = [sum((d[t] - m) * (d[t - k] - m) for t in range(k, n)) / n for k in range(24)]
    v = (c[0] + 2 * sum((1 - k / 24) * c[k] for k in range(1, 24))) / n
    assert got["good"]["statistic"] == pytest.approx(m / math.sqrt(v))
    assert {r["better"] for r in evaluation.forecast_significance(spark, sf01).collect()} <= {"seasonal_naive", "persistence", "neither"}


def test_compacted_weather_history_equals_the_log(spark, sf001):
    compacted = features.weather_history_compaction(spark, sf001)
    plain = features.upsert_weather_history(spark, sf001)
    assert compacted.count() == plain.count() > 0
    assert compacted.select(*plain.columns).exceptAll(plain).count() == 0
