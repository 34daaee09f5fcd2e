-- Mean absolute residual and count by hour, weekday, month and holiday flag.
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
, hol AS (
  SELECT DISTINCT a.area_code, h.day FROM areas a JOIN holiday_days h ON h.country_code = a.country_code
), pc AS (
  SELECT pred.*, hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, month(ts) AS month,
         EXISTS (SELECT 1 FROM hol WHERE hol.area_code = pred.area_code AND hol.day = CAST(ts AS DATE)) AS is_holiday
  FROM pred
)
SELECT area_code, 'hour' AS grouping, CAST(hour AS VARCHAR) AS category, avg(abs(actual - prediction)) AS mean_abs_residual, count(*) AS count FROM pc GROUP BY ALL
UNION ALL
SELECT area_code, 'day_of_week', CAST(day_of_week AS VARCHAR), avg(abs(actual - prediction)), count(*) FROM pc GROUP BY ALL
UNION ALL
SELECT area_code, 'month', CAST(month AS VARCHAR), avg(abs(actual - prediction)), count(*) FROM pc GROUP BY ALL
UNION ALL
SELECT area_code, 'is_holiday', CASE WHEN is_holiday THEN 'true' ELSE 'false' END, avg(abs(actual - prediction)), count(*) FROM pc GROUP BY ALL
