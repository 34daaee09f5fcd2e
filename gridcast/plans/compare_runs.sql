-- Runs of the hub series, newest first, with name, key parameters and rounded metrics.
SELECT run_id, coalesce(run_name, run_id) AS name, started_at,
       params['n_estimators'] AS n_estimators, params['max_depth'] AS max_depth,
       params['learning_rate'] AS learning_rate, params['feature_groups'] AS feature_groups,
       round(metrics['val_mae'], 4) AS val_mae, round(metrics['val_rmse'], 4) AS val_rmse,
       round(metrics['val_smape'], 4) AS val_smape, round(metrics['val_r2'], 4) AS val_r2
FROM model_runs WHERE tags['series'] = '10ZHUB0000000C'
ORDER BY started_at DESC, run_id LIMIT 50
