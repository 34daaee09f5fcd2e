-- Per area: distinct price hours, steps longer than three hours, the largest step.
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
)
, st AS (
  SELECT area_code, date_diff('hour', lag(ts) OVER (PARTITION BY area_code ORDER BY ts), ts) AS step FROM s
)
SELECT area_code, count(*) AS hours, count(*) FILTER (WHERE step > 3) AS long_gaps,
       max(step) AS max_step_hours, count(*) FILTER (WHERE step > 3) > 0 AS reported
FROM st GROUP BY area_code
