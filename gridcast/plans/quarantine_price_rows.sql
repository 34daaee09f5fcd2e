-- Every raw price row with its sorted rejection reasons: null or NaN price, off the whole hour,
-- or outranked by another row of the same area and hour (chunk, publication, price).
WITH r AS (
  SELECT *, CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS p,
         row_number() OVER (PARTITION BY area_code, delivery_start
           ORDER BY chunk_no DESC, published_at DESC,
                    CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END DESC NULLS LAST) AS rn
  FROM price_feed
), t AS (
  SELECT area_code, delivery_start, price_eur_mwh, chunk_no, published_at,
         list_filter([CASE WHEN p IS NULL THEN 'null_price' END,
                      CASE WHEN date_trunc('hour', delivery_start) <> delivery_start THEN 'off_grid' END,
                      CASE WHEN rn > 1 THEN 'superseded' END], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT *, len(reasons) = 0 AS accepted FROM t
