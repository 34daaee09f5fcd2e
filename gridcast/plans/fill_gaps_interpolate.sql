-- Linear interpolation in grid position of price runs of at most two missing hours.
-- A short run at the end takes the last known price; one at the start stays null.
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
  SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY ts) AS pos,
            sum(CASE WHEN price IS NOT NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
  FROM g
), anchors AS (
  SELECT area_code, rid, price AS a, pos AS pa FROM r WHERE price IS NOT NULL
), l AS (
  SELECT r.*, count(*) FILTER (WHERE r.price IS NULL) OVER (PARTITION BY r.area_code, r.rid) AS rlen,
         a0.a, a0.pa, a1.a AS b, a1.pa AS pb
  FROM r
  LEFT JOIN anchors a0 ON a0.area_code = r.area_code AND a0.rid = r.rid
  LEFT JOIN anchors a1 ON a1.area_code = r.area_code AND a1.rid = r.rid + 1
), f AS (
  SELECT *, (price IS NULL AND rlen <= 2 AND rid > 0) AS fill FROM l
)
SELECT area_code, ts,
       CASE WHEN NOT fill THEN price
            WHEN b IS NULL THEN a
            ELSE a + (b - a) * (pos - pa) / (pb - pa) END AS price_eur_mwh,
       fill AS is_imputed
FROM f
