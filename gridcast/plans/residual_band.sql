-- Residual with a trailing mean and population deviation over min(max(n/10, 1), 50) rows.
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
, r AS (
  SELECT area_code, ts, actual - prediction AS residual,
         row_number() OVER (PARTITION BY area_code ORDER BY ts) AS rn,
         count(*) OVER (PARTITION BY area_code) AS n
  FROM pred
), pairs AS (
  SELECT a.area_code, a.ts, a.residual, b.residual AS x
  FROM r a JOIN r b ON a.area_code = b.area_code
   AND b.rn <= a.rn AND b.rn > a.rn - least(greatest(a.n // 10, 1), 50)
), band AS (
  SELECT area_code, ts, residual, avg(x) AS band_mean, stddev_pop(x) AS band_std FROM pairs GROUP BY ALL
)
SELECT area_code, ts, residual, band_mean, band_std, band_mean - band_std AS lower, band_mean + band_std AS upper FROM band
