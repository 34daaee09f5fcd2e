import pytest

from gridcast.plans import evaluation, features, market, runs, training
from tests.sqlcheck import duck_rows, sql_of
from tests.sqlcheck import assert_matches_sql

PRICE_ONLY = {
    "reindex_hourly_grid": market.reindex_hourly_grid,
    "fill_gaps_ffill": market.fill_gaps_ffill,
    "fill_gaps_interpolate": market.fill_gaps_interpolate,
    "align_market_feeds": market.align_market_feeds,
    "missing_runs": market.missing_runs,
    "dataset_manifest": market.dataset_manifest,
    "imputation_stats": market.imputation_stats,
    "detect_gaps": market.detect_gaps,
    "clip_time_range": market.clip_time_range,
    "validate_price_feed": market.validate_price_feed,
    "normalize_load_times": market.normalize_load_times,
    "dedupe_feed_chunks": market.dedupe_feed_chunks,
    "rollup_generation": market.rollup_generation,
    "source_consistency": market.source_consistency,
    "coverage_check": market.coverage_check,
    "drop_incomplete_rows": market.drop_incomplete_rows,
    "compare_runs": runs.compare_runs,
    "unit_generation_quality": market.unit_generation_quality,
    "quarantine_price_rows": market.quarantine_price_rows,
    "parse_weather_responses": features.parse_weather_responses,
    "upsert_weather_history": features.upsert_weather_history,
    "covariate_correlation": features.covariate_correlation,
}
CLEANED = {
    "ingest_market_feeds": market.ingest_market_feeds,
    "baseline_persistence": evaluation.baseline_persistence,
    "baseline_seasonal_naive": evaluation.baseline_seasonal_naive,
    "accuracy_metrics": evaluation.accuracy_metrics,
    "scaled_error_metrics": evaluation.scaled_error_metrics,
    "residual_by_category": evaluation.residual_by_category,
    "residual_by_quantile": evaluation.residual_by_quantile,
    "residual_by_direction": evaluation.residual_by_direction,
    "residual_band": evaluation.residual_band,
    "forecast_window": evaluation.forecast_window,
    "rolling_origin_backtest": evaluation.rolling_origin_backtest,
    "calendar_features": features.calendar_features,
    "holiday_flag": features.holiday_flag,
    "holiday_proximity": features.holiday_proximity,
    "lag_features": features.lag_features,
    "rolling_features": features.rolling_features,
    "derivative_features": features.derivative_features,
    "availability_lag": features.availability_lag,
    "time_split": training.time_split,
    "split_summary": training.split_summary,
    "drop_selected_nulls": training.drop_selected_nulls,
    "training_set": training.training_set,
    "join_weather": features.join_weather,
    "weather_coverage_report": features.weather_coverage_report,
    "build_feature_table": features.build_feature_table,
    "read_feature_table": features.read_feature_table,
    "reference_snapshot": features.reference_snapshot,
    "refresh_feature_table": features.refresh_feature_table,
    "write_run_results": runs.write_run_results,
}


def test_holiday_calendar_days_match_sql(spark, sf001):
    got = sorted(r["day"] for r in features.holiday_calendar(spark, sf001).collect())
    _, rows = duck_rows(sf001, sql_of("holiday_calendar"))
    assert got == sorted(r[0] for r in rows)


def test_csv_export_reads_back_the_cleaned_table(spark, sf01):
    from gridcast.plans import exchange

    assert_matches_sql(exchange.export_series_csv(spark, sf01), "ingest_market_feeds", sf01)
