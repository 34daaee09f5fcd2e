-- Seasonal-naive (168) forecasts from every Monday origin, scored on the following week.
-- Built on the cleaned hourly table and the seasonal-naive (season 168) validation forecast
-- (train before 2023-12-31, validation before 2024-06-30).
-- include cleaned_market.sql
, r AS (
  SELECT area_code, ts, price_eur_mwh AS y, date_trunc('week', ts) AS origin,
         row_number() OVER (PARTITION BY area_code ORDER BY ts) AS rn,
         min(ts) OVER (PARTITION BY area_code) AS first_ts
  FROM clean
), w AS (
  SELECT *, min(rn) OVER (PARTITION BY area_code, origin) AS rn0 FROM r
), f AS (
  SELECT *, least(168, rn0 - 1) AS hlen, rn - rn0 AS i FROM w WHERE origin >= first_ts + INTERVAL 168 HOUR
), p AS (
  SELECT f.area_code, f.origin, f.y, h.y AS pred
  FROM f JOIN r h ON h.area_code = f.area_code AND h.rn = f.rn0 - f.hlen + (f.i % f.hlen)
)
SELECT area_code, origin, count(*) AS n, avg(abs(y - pred)) AS mae, sqrt(avg((y - pred) * (y - pred))) AS rmse
FROM p GROUP BY area_code, origin
