import datetime as dt

from gridcast.operators import baselines
from tests.helpers import series


def test_persistence_and_seasonal_naive_forecast_from_end_of_training(spark):
    start = dt.datetime(2023, 12, 31, 18)
    values = [10, 20, 30, 40, 50, 60, 1, 2, 3, 4, 5]
    df = series(spark, values, start=start, col="price")
    out = baselines.naive_forecasts(df, ["area_code"], "ts", "price", "2024-01-01", "2024-02-01", season=3).orderBy("ts").collect()
    assert [r["persistence"] for r in out] == [60.0] * 5
    assert [r["seasonal_naive"] for r in out] == [40.0, 50.0, 60.0, 40.0, 50.0]
    assert [r["actual"] for r in out] == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_short_history_and_no_history(spark):
    start = dt.datetime(2023, 12, 31, 22)
    df = series(spark, [10, 20, 1, 2, 3], start=start, col="price")
    out = baselines.naive_forecasts(df, ["area_code"], "ts", "price", "2024-01-01", "2024-02-01", season=168).orderBy("ts").collect()
    assert [r["seasonal_naive"] for r in out] == [10.0, 20.0, 10.0]
    none = series(spark, [1, 2], start=dt.datetime(2024, 1, 2), col="price")
    out = baselines.naive_forecasts(none, ["area_code"], "ts", "price", "2024-01-01", "2024-02-01").collect()
    assert [r["seasonal_naive"] for r in out] == [0.0, 0.0]
    assert [r["persistence"] for r in out] == [None, None]


def test_split_bounds_are_checked(spark):
    import pytest

    with pytest.raises(ValueError):
        baselines.split_label("ts", "2024-06-30", "2023-12-31")


def test_backtest_matches_brute_force(spark):
    start = dt.datetime(2024, 1, 1)
    values = [float((i * 7) % 23) for i in range(24 * 30)]
    df = series(spark, values, start=start, col="price", drop=tuple(range(300, 340)))
    got = {r["origin"]: r for r in baselines.rolling_origin_backtest(df, ["area_code"], "ts", "price", 168).collect()}
    rows = sorted((r["ts"], r["price"]) for r in df.collect())
    first = rows[0][0]
    expected = {}
    for i, (t, y) in enumerate(rows):
        origin = dt.datetime.combine((t - dt.timedelta(days=t.weekday())).date(), dt.time())
        if origin < first + dt.timedelta(hours=168):
            continue
        before = [v for (u, v) in rows if u < origin][-168:]
        week = [v for (u, v) in rows if origin <= u < origin + dt.timedelta(days=7)]
        j = [u for (u, v) in rows if origin <= u < origin + dt.timedelta(days=7)].index(t)
        p = before[j % len(before)]
        expected.setdefault(origin, []).append(abs(y - p))
    assert set(got) == set(expected)
    for o, errs in expected.items():
        assert got[o]["n"] == len(errs)
        assert abs(got[o]["mae"] - sum(errs) / len(errs)) < 1e-9
