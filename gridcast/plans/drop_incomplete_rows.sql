-- Forward-filled price grid rows that still have a price.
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
  SELECT b.area_code, x.ts, s.price
  FROM b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS ts) x
  LEFT JOIN s ON s.area_code = b.area_code AND s.ts = x.ts
), r AS (
  SELECT *, sum(CASE WHEN price IS NOT NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
  FROM g
), l AS (
  SELECT *, count(*) FILTER (WHERE price IS NULL) OVER (PARTITION BY area_code, rid) AS rlen,
            max(price) OVER (PARTITION BY area_code, rid) AS anchor
  FROM r
)
SELECT * FROM (SELECT area_code, ts,
       CASE WHEN price IS NULL AND rlen <= 2 AND rid > 0 THEN anchor ELSE price END AS price_eur_mwh,
       (price IS NULL AND rlen <= 2 AND rid > 0) AS is_imputed
FROM l) WHERE price_eur_mwh IS NOT NULL
