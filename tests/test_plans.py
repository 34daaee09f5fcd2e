"""Plan checks: no Python UDF anywhere, and keyed windows partitioned by their keys."""

import pytest
from gridcast.plans import evaluation, features, market, serving

JOBS = [
    market.reindex_hourly_grid,
    market.fill_gaps_interpolate,
    market.clean_market_table,
    market.unit_generation_quality,
    features.feature_frame,
    evaluation.accuracy_metrics,
    evaluation.rolling_origin_backtest,
    evaluation.residual_band,
    serving.validate_feature_rows,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan_and_no_single_partition_window(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(market.detect_gaps(spark, sf001))
    assert "price_eur_mwh" not in plan.split("ReadSchema")[1].split("\n")[0]
