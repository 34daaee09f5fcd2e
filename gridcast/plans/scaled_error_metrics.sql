-- MAE scaled by the 168-row seasonal difference inside validation (rmae) and training (mase).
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
, dv AS (
  SELECT area_code, count(*) AS rows, avg(d) AS d FROM (
    SELECT area_code, abs(actual - lag(actual, 168) OVER (PARTITION BY area_code ORDER BY ts)) AS d FROM pred)
  GROUP BY area_code
), dt AS (
  SELECT area_code, count(*) AS rows, avg(d) AS d FROM (
    SELECT area_code, abs(y - lag(y, 168) OVER (PARTITION BY area_code ORDER BY ts)) AS d FROM s WHERE split = 'train')
  GROUP BY area_code
), m AS (SELECT area_code, avg(abs(actual - prediction)) AS mae FROM pred GROUP BY area_code)
SELECT m.area_code, m.mae,
       CASE WHEN dv.rows > 168 AND dv.d <> 0 THEN m.mae / dv.d END AS rmae,
       CASE WHEN dt.rows > 168 AND dt.d <> 0 THEN m.mae / dt.d END AS mase
FROM m LEFT JOIN dv ON dv.area_code = m.area_code LEFT JOIN dt ON dt.area_code = m.area_code
