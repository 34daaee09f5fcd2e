-- MAE, RMSE, R squared and sMAPE per area of the seasonal-naive validation forecast.
-- Built on the cleaned hourly table and the seasonal-naive (season 168) validation forecast
-- (train before 2023-12-31, validation before 2024-06-30).
-- include cleaned_market.sql
, s AS (
  SELECT area_code, ts, price_eur_mwh AS y,
         CASE WHEN ts < TIMESTAMP '2023-12-31' THEN 'train'
              WHEN ts < TIMESTAMP '2024-06-30' THEN 'val' ELSE 'test' END AS split
  FROM clean
), tr AS (
  SELECT area_code, ts, y, row_number() OVER (PARTITION BY area_code ORDER BY ts DESC) AS rev,
         count(*) OVER (PARTITION BY area_code) AS n
  FROM s WHERE split = 'train'
), hist AS (
  SELECT area_code, y, least(168, n) - rev AS idx, least(168, n) AS len FROM tr WHERE rev <= 168
), hl AS (SELECT DISTINCT area_code, len FROM hist
), va AS (
  SELECT area_code, ts, y, row_number() OVER (PARTITION BY area_code ORDER BY ts) - 1 AS i
  FROM s WHERE split = 'val'
), pred AS (
  SELECT va.area_code, va.ts, va.y AS actual, coalesce(h.y, 0.0) AS prediction
  FROM va LEFT JOIN hl ON hl.area_code = va.area_code
  LEFT JOIN hist h ON h.area_code = va.area_code AND h.idx = va.i % hl.len
)
, e AS (SELECT *, actual - prediction AS err, avg(actual) OVER (PARTITION BY area_code) AS ybar FROM pred)
SELECT area_code, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
       CASE WHEN sum((actual - ybar) * (actual - ybar)) > 0
            THEN 1 - sum(err * err) / sum((actual - ybar) * (actual - ybar))
            WHEN sum(err * err) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       100 * avg(2 * abs(err) / (abs(actual) + abs(prediction) + 1e-12)) AS smape
FROM e GROUP BY area_code
