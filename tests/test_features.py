import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.holidays import easter_sunday, holiday_calendar_for_years
from gridcast.operators import features as fx
from tests.helpers import approx, column, series


def test_rolling_mean_and_sample_std_include_current_row(spark):
    out = fx.rolling_features(series(spark, [1, 2, 3, 4, 5]), ["area_code"], "ts", "y", windows=(3,))
    assert approx(column(out, "rolling_mean_3h")) == [1.0, 1.5, 2.0, 3.0, 4.0]
    assert approx(column(out, "rolling_std_3h"), 4) == [None, 0.7071, 1.0, 1.0, 1.0]


def test_rolling_ignores_nulls(spark):
    out = fx.rolling_features(series(spark, [1, None, 3, 4]), ["area_code"], "ts", "y", windows=(2,))
    assert approx(column(out, "rolling_mean_2h")) == [1.0, 1.0, 3.0, 3.5]
    assert approx(column(out, "rolling_std_2h"), 4) == [None, None, None, 0.7071]


def test_rolling_without_current_row_never_sees_the_target(spark):
    base = series(spark, [1, 2, 3, 4, 5])
    changed = series(spark, [1, 2, 3, 4, 500])
    a = fx.rolling_features(base, ["area_code"], "ts", "y", windows=(3,), include_current=False)
    b = fx.rolling_features(changed, ["area_code"], "ts", "y", windows=(3,), include_current=False)
    assert column(a, "rolling_mean_3h") == column(b, "rolling_mean_3h")


def test_order_two_is_a_lag_two_difference(spark):
    out = fx.derivative_features(series(spark, [1, 2, 4, 8, 16]), ["area_code"], "ts", "y", orders=(2,), windows=(1,))
    assert approx(column(out, "y_diff_2_w1")) == [None, None, 3.0, 6.0, 12.0]


def test_smoothed_difference(spark):
    out = fx.derivative_features(series(spark, [1, 2, 3, 4, 5]), ["area_code"], "ts", "y", orders=(1,), windows=(3,))
    assert approx(column(out, "y_diff_1_w3")) == [None, 0.5, 0.5, 1.0, 1.0]


def test_lags_count_rows_per_series(spark):
    df = series(spark, [1, 2, 3]).unionByName(series(spark, [10, 20], area="B"))
    out = fx.lag_features(df, ["area_code"], "ts", "y", periods=(2, 1, 1))
    a = out.where("area_code = 'A'")
    assert column(a, "lag_1h") == [None, 1.0, 2.0]
    assert column(a, "lag_2h") == [None, None, 1.0]
    assert column(out.where("area_code = 'B'"), "lag_1h") == [None, 10.0]
    assert out.columns[-2:] == ["lag_1h", "lag_2h"]


def test_availability_lag_replaces_raw_columns(spark):
    df = series(spark, [1, 2, 3, 4], col="load_mw")
    out = fx.availability_lag(df, ["area_code"], "ts", ["load_mw"], 2)
    assert "load_mw" not in out.columns
    assert column(out, "load_mw_lag2h") == [None, None, 1.0, 2.0]
    with pytest.raises(ValueError):
        fx.availability_lag(df, ["area_code"], "ts", ["load_mw"], 0)


def _holidays(spark, days):
    return spark.createDataFrame([("A", d) for d in days], "area_code string, day date")


def test_holiday_proximity_in_whole_days(spark):
    hol = _holidays(spark, [dt.date(2024, 4, 1), dt.date(2024, 5, 1)])
    times = [dt.datetime(2024, 4, 30, 13), dt.datetime(2024, 4, 28), dt.datetime(2024, 5, 1, 23), dt.datetime(2024, 3, 1)]
    df = spark.createDataFrame([("A", t) for t in times], "area_code string, ts timestamp_ntz")
    out = {r["ts"]: r for r in fx.holiday_proximity(df, hol).collect()}
    assert (out[times[0]]["days_to_next_holiday"], out[times[0]]["days_since_last_holiday"]) == (1, 29)
    assert (out[times[1]]["days_to_next_holiday"], out[times[1]]["days_since_last_holiday"]) == (3, 27)
    assert (out[times[2]]["days_to_next_holiday"], out[times[2]]["days_since_last_holiday"]) == (0, 0)
    assert out[times[3]]["days_since_last_holiday"] is None
    assert out[times[3]]["days_to_next_holiday"] == 31


def test_holiday_proximity_without_holidays_is_null(spark):
    df = spark.createDataFrame([("A", dt.datetime(2024, 12, 31))], "area_code string, ts timestamp_ntz")
    out = fx.holiday_proximity(df, _holidays(spark, [])).collect()[0]
    assert out["days_to_next_holiday"] is None and out["days_since_last_holiday"] is None


def test_calendar_uses_utc_date_and_monday_zero(spark):
    hol = _holidays(spark, [dt.date(2024, 1, 1), dt.date(2024, 1, 1)])
    times = [dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 7, 5), dt.datetime(2024, 1, 2)]
    df = spark.createDataFrame([("A", t) for t in times] + [("Z", times[0])], "area_code string, ts timestamp_ntz")
    out = {(r["area_code"], r["ts"]): r for r in fx.calendar_features(df, hol).collect()}
    monday = out[("A", times[0])]
    assert (monday["hour"], monday["day_of_week"], monday["week_of_year"], monday["is_holiday"], monday["is_workday"]) == (23, 0, 1, True, False)
    assert out[("A", times[1])]["day_of_week"] == 6 and not out[("A", times[1])]["is_workday"]
    assert out[("A", times[2])]["is_workday"]
    assert out[("Z", times[0])]["is_holiday"] is False
    assert fx.calendar_features(df, hol).count() == 4


def test_easter_dates(spark):
    years = spark.createDataFrame([(y,) for y in (1995, 2000, 2023, 2024, 2025)], "year int")
    got = [r[0] for r in years.select(easter_sunday(F.col("year"))).orderBy(1).collect()]
    assert got == [dt.date(1995, 4, 16), dt.date(2000, 4, 23), dt.date(2023, 4, 9), dt.date(2024, 3, 31), dt.date(2025, 4, 20)]


def test_statutory_calendar_for_2024(spark):
    cal = holiday_calendar_for_years(spark.createDataFrame([(2024,)], "year int"))
    days = {r["day"] for r in cal.collect()}
    assert dt.date(2024, 4, 1) in days and dt.date(2024, 5, 30) in days
    assert dt.date(2024, 3, 29) not in days
    assert len(days) == 13
