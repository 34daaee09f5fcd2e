import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import grid
from tests.helpers import approx, column, hours, series


def test_reindex_fills_absent_hours_with_nulls(spark):
    df = series(spark, list(range(72)), start=dt.datetime(2024, 3, 30), drop=(26, 34))
    out = grid.reindex_to_grid(df, ["area_code"], "ts", present_col="present")
    assert out.count() == 72
    assert out.where(F.col("y").isNull()).count() == 2
    assert out.where(~F.col("present")).count() == 2


def test_reindex_discards_off_grid_rows_and_keeps_series_apart(spark):
    rows = [
        ("A", dt.datetime(2024, 1, 1, 0), 1.0),
        ("A", dt.datetime(2024, 1, 1, 0, 15), 9.0),
        ("A", dt.datetime(2024, 1, 1, 3), 4.0),
        ("B", dt.datetime(2024, 1, 1, 5), 7.0),
    ]
    df = spark.createDataFrame(rows, "area_code string, ts timestamp_ntz, y double")
    out = grid.reindex_to_grid(df, ["area_code"], "ts")
    a = out.where("area_code = 'A'")
    assert column(a, "y") == [1.0, None, None, 4.0]
    assert out.where("area_code = 'B'").count() == 1




def test_weekly_grid(spark):
    rows = [("A", dt.datetime(2024, 1, 1, 5), 1.0), ("A", dt.datetime(2024, 1, 20), 2.0),
            ("A", dt.datetime(2024, 1, 15, 5), 3.0)]
    df = spark.createDataFrame(rows, "area_code string, ts timestamp_ntz, y double")
    out = grid.reindex_to_grid(df, ["area_code"], "ts", step_hours=168)
    assert column(out, "ts") == [dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 8, 5), dt.datetime(2024, 1, 15, 5)]


def test_ffill_short_gaps(spark):
    df = series(spark, list(range(72)), start=dt.datetime(2024, 3, 30), drop=(26, 34))
    g = grid.reindex_to_grid(df, ["area_code"], "ts")
    out = grid.fill_short_gaps(g, ["area_code"], "ts", ["y"], 2, "ffill")
    assert out.where("is_imputed").count() == 2
    assert out.where(F.col("y").isNull()).count() == 0
    filled = {r["ts"]: r["y"] for r in out.where("is_imputed").collect()}
    assert sorted(filled.values()) == [25.0, 33.0]


def test_long_gap_stays_unfilled(spark):
    df = series(spark, list(range(24)), drop=(10, 11, 12, 13, 14))
    g = grid.reindex_to_grid(df, ["area_code"], "ts")
    out = grid.fill_short_gaps(g, ["area_code"], "ts", ["y"], 2, "ffill")
    assert out.where("is_imputed").count() == 0
    assert out.where(F.col("y").isNull()).count() == 5


def test_interpolate_edges_follow_linear_rules(spark):
    df = series(spark, [None, 1, None, None, 4, None])
    out = grid.fill_short_gaps(df, ["area_code"], "ts", ["y"], 2, "interpolate")
    assert approx(column(out, "y")) == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert column(out, "is_imputed") == [False, False, True, True, False, True]


def test_leading_short_run_stays_null_with_ffill(spark):
    df = series(spark, [None, 5, None, 7])
    out = grid.fill_short_gaps(df, ["area_code"], "ts", ["y"], 2, "ffill")
    assert column(out, "y") == [None, 5.0, 5.0, 7.0]
    assert column(out, "is_imputed") == [False, False, True, False]


def test_run_spans_columns(spark):
    def f(v):
        return None if v is None else float(v)

    rows = [("A", t, f(a), f(b)) for t, a, b in zip(hours(6), [1, None, 3, 4, 5, 6], [1, 2, None, 4, 5, 6])]
    df = spark.createDataFrame(rows, "area_code string, ts timestamp_ntz, a double, b double")
    runs = grid.missing_runs(df, ["area_code"], "ts", ["a", "b"]).collect()
    assert [(r["run_hours"]) for r in runs] == [2]
    out = grid.fill_short_gaps(df, ["area_code"], "ts", ["a", "b"], 1, "ffill")
    assert column(out, "a") == [1, None, 3, 4, 5, 6]
    assert column(out, "is_imputed") == [False] * 6
    out2 = grid.fill_short_gaps(df, ["area_code"], "ts", ["a", "b"], 2, "ffill")
    assert column(out2, "a") == [1, 1, 3, 4, 5, 6]
    assert column(out2, "b") == [1, 2, 2, 4, 5, 6]


def test_unknown_fill_method_is_an_error(spark):
    with pytest.raises(ValueError):
        grid.fill_short_gaps(series(spark, [1, 2]), ["area_code"], "ts", ["y"], 2, "spline")


def test_detect_gaps_reports_only_long_steps(spark):
    three_missing = series(spark, list(range(10)), drop=(3, 4, 5))
    two_missing = series(spark, list(range(10)), area="B", drop=(3, 4))
    out = {r["area_code"]: r for r in grid.detect_gaps(three_missing.unionByName(two_missing), ["area_code"], "ts", 2).collect()}
    assert out["A"]["reported"] and out["A"]["long_gaps"] == 1 and out["A"]["max_step_hours"] == 4
    assert not out["B"]["reported"] and out["B"]["max_step_hours"] == 3


def test_fill_is_invariant_to_partitioning(spark):
    df = series(spark, [1, None, None, 4, None, None, None, 8] * 20)
    g = grid.reindex_to_grid(df, ["area_code"], "ts")
    a = grid.fill_short_gaps(g, ["area_code"], "ts", ["y"], 2, "interpolate")
    b = grid.fill_short_gaps(g.repartition(7), ["area_code"], "ts", ["y"], 2, "interpolate")
    assert sorted(a.collect()) == sorted(b.collect())
