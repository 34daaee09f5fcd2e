-- Hourly price grid per area: whole-hour rows, precedence dedupe, every hour from first to last.
WITH p AS (
  SELECT area_code, delivery_start AS ts,
         CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price,
         chunk_no, published_at
  FROM price_feed
  WHERE date_trunc('hour', delivery_start) = delivery_start
), s AS (
  SELECT area_code, ts, price FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, ts
              ORDER BY chunk_no DESC, published_at DESC, price DESC NULLS LAST) AS rn
    FROM p) WHERE rn = 1
), b AS (
  SELECT area_code, min(ts) AS lo, max(ts) AS hi FROM s GROUP BY area_code
), g AS (
  SELECT area_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b
)
SELECT g.area_code, g.ts, s.price AS price_eur_mwh, s.ts IS NOT NULL AS present
FROM g LEFT JOIN s ON g.area_code = s.area_code AND g.ts = s.ts
