import pytest

from gridcast.operators import metrics, residuals
from tests.helpers import hours


def pred_frame(spark, actual, predicted, area="A"):
    rows = [(area, t, float(a), float(p)) for t, a, p in zip(hours(len(actual)), actual, predicted)]
    return spark.createDataFrame(rows, "area_code string, ts timestamp_ntz, actual double, prediction double")


def test_point_metrics(spark):
    r = metrics.accuracy_metrics(pred_frame(spark, [1, 2, 3], [2, 3, 4]), ["area_code"]).collect()[0]
    assert (r["n"], r["mae"], r["rmse"], round(r["r2"], 9)) == (3, 1.0, 1.0, -0.5)


def test_smape_reaches_200(spark):
    r = metrics.accuracy_metrics(pred_frame(spark, [1, -1, 5], [-1, 1, -5]), ["area_code"]).collect()[0]
    assert r["smape"] == pytest.approx(200.0)


def test_r2_for_constant_actuals(spark):
    perfect = metrics.accuracy_metrics(pred_frame(spark, [5, 5], [5, 5]), ["area_code"]).collect()[0]
    off = metrics.accuracy_metrics(pred_frame(spark, [5, 5], [4, 6]), ["area_code"]).collect()[0]
    assert (perfect["r2"], off["r2"]) == (1.0, 0.0)


def test_unknown_metric_is_an_error(spark):
    with pytest.raises(ValueError):
        metrics.accuracy_metrics(pred_frame(spark, [1], [1]), ["area_code"], metrics=("mape",))


def test_rmae_scales_inside_the_split(spark):
    p = pred_frame(spark, [1, 2, 3, 4, 5, 6], [1] * 6)
    r = metrics.scaled_errors(p, p.select("area_code", "ts", "actual"), ["area_code"], period=2).collect()[0]
    assert r["rmae"] == pytest.approx(1.25)


def test_mase_scales_by_training(spark):
    train = pred_frame(spark, list(range(1, 11)), [0] * 10).select("area_code", "ts", "actual")
    p = pred_frame(spark, [10, 11, 12], [9, 9, 9])
    r = metrics.scaled_errors(p, train, ["area_code"], period=3).collect()[0]
    assert r["mase"] == pytest.approx(2 / 3)
    assert r["rmae"] is None


def test_quantile_bins(spark):
    out = residuals.residual_by_quantile(pred_frame(spark, [10, 20, 30, 40, 50, 60, 70, 80], [0] * 8), ["area_code"], 4)
    assert sorted(r["count"] for r in out.collect()) == [2, 2, 2, 2]
    tied = residuals.residual_by_quantile(pred_frame(spark, [1, 1, 1, 1, 2, 3], [0] * 6), ["area_code"], 4)
    rows = sorted((r["bin"], r["upper_edge"], r["count"]) for r in tied.collect())
    assert rows == [(1, 1.75, 4), (2, 3.0, 2)]
    assert residuals.residual_by_quantile(pred_frame(spark, [5, 5, 5], [0] * 3), ["area_code"], 4).count() == 0
    assert residuals.residual_by_quantile(pred_frame(spark, [5, 6, 7], [0] * 3), ["area_code"], 0).count() == 0


def test_direction_breakdown(spark):
    out = residuals.residual_by_direction(pred_frame(spark, [10, 11, 12, 12, 11], [0] * 5), ["area_code"])
    assert {r["direction"]: r["count"] for r in out.collect()} == {"rising": 2, "flat": 1, "falling": 1}


def test_category_breakdown_skips_absent_columns(spark):
    p = pred_frame(spark, [1, 2, 3, 4], [1, 1, 1, 1]).selectExpr("*", "hour(ts) AS hour", "true AS is_holiday")
    out = residuals.residual_by_category(p, ["area_code"])
    assert {r["grouping"] for r in out.collect()} == {"hour", "is_holiday"}
    assert {r["category"] for r in out.where("grouping = 'is_holiday'").collect()} == {"true"}


def test_band_width_depends_on_row_count(spark):
    actual = [float(i % 7) for i in range(30)]
    out = residuals.residual_band(pred_frame(spark, actual, [0] * 30), ["area_code"]).orderBy("ts").collect()
    # 30 rows: window of 3 rows.
    import statistics

    for i, r in enumerate(out):
        window = actual[max(0, i - 2): i + 1]
        assert r["band_mean"] == pytest.approx(sum(window) / len(window))
        assert r["band_std"] == pytest.approx(statistics.pstdev(window))
    assert out[0]["band_std"] == 0.0
