-- Seasonal-naive run results per split (val, test), area and metric: mae, rmse, r2, smape and
-- rmae (168-row seasonal difference inside the split); each split's forecast repeats the last 168
-- training prices from its first row.
-- include cleaned_market.sql
, s AS (
  SELECT area_code, ts, price_eur_mwh AS y,
         CASE WHEN ts < TIMESTAMP '2023-12-31' THEN 'train'
              WHEN ts < TIMESTAMP '2024-06-30' THEN 'val' ELSE 'test' END AS split
  FROM clean
), tr AS (
  SELECT area_code, y, row_number() OVER (PARTITION BY area_code ORDER BY ts DESC) AS rev,
         count(*) OVER (PARTITION BY area_code) AS n
  FROM s WHERE split = 'train'
), hist AS (
  SELECT area_code, y, least(168, n) - rev AS idx, least(168, n) AS len FROM tr WHERE rev <= 168
), hl AS (SELECT DISTINCT area_code, len FROM hist
), sc AS (
  SELECT area_code, ts, y, split, row_number() OVER (PARTITION BY area_code, split ORDER BY ts) - 1 AS i
  FROM s WHERE split IN ('val', 'test')
), pred AS (
  SELECT sc.area_code, sc.ts, sc.split, sc.y AS actual, coalesce(h.y, 0.0) AS prediction
  FROM sc LEFT JOIN hl ON hl.area_code = sc.area_code
  LEFT JOIN hist h ON h.area_code = sc.area_code AND h.idx = sc.i % hl.len
), e AS (
  SELECT *, actual - prediction AS err, avg(actual) OVER (PARTITION BY area_code, split) AS ybar,
         abs(actual - lag(actual, 168) OVER (PARTITION BY area_code, split ORDER BY ts)) AS d
  FROM pred
), m AS (
  SELECT split, area_code, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
         CASE WHEN sum((actual - ybar) * (actual - ybar)) > 0
              THEN 1 - sum(err * err) / sum((actual - ybar) * (actual - ybar))
              WHEN sum(err * err) = 0 THEN 1.0 ELSE 0.0 END AS r2,
         100 * avg(2 * abs(err) / (abs(actual) + abs(prediction) + 1e-12)) AS smape,
         avg(d) AS dd
  FROM e GROUP BY split, area_code
), mm AS (
  SELECT *, CASE WHEN n > 168 AND dd <> 0 THEN mae / dd END AS rmae FROM m
)
SELECT 'seasonal-naive-baseline' AS run_id, split, area_code, metric, value FROM (
  SELECT split, area_code, 'mae' AS metric, mae AS value FROM mm UNION ALL
  SELECT split, area_code, 'rmse', rmse FROM mm UNION ALL
  SELECT split, area_code, 'r2', r2 FROM mm UNION ALL
  SELECT split, area_code, 'smape', smape FROM mm UNION ALL
  SELECT split, area_code, 'rmae', rmae FROM mm)
