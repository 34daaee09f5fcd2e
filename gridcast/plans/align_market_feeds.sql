-- Full outer join of the deduplicated hourly price, load and generation roll-up per area.
WITH p0 AS (
  SELECT area_code, delivery_start AS ts,
         CASE WHEN isnan(price_eur_mwh) THEN NULL ELSE price_eur_mwh END AS price,
         chunk_no, published_at
  FROM price_feed
  WHERE date_trunc('hour', delivery_start) = delivery_start
), price AS (
  SELECT area_code, ts, price AS price_eur_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, ts
              ORDER BY chunk_no DESC, published_at DESC, price DESC NULLS LAST) AS rn
    FROM p0) WHERE rn = 1
), l0 AS (
  SELECT area_code,
         coalesce(
           try_strptime(regexp_replace(trim(period_start), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')::timestamp,
           try_strptime(trim(period_start), '%Y-%m-%dT%H:%M:%S'),
           try_strptime(trim(period_start), '%Y-%m-%d %H:%M:%S')) AS ts,
         CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END AS load_mw,
         published_at
  FROM load_feed
), load AS (
  SELECT area_code, ts, load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, ts
              ORDER BY published_at DESC, load_mw DESC NULLS LAST) AS rn
    FROM l0 WHERE ts IS NOT NULL) WHERE rn = 1
), g0 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY unit_id, ts
              ORDER BY chunk_no DESC, published_at DESC, generation_mw DESC NULLS LAST) AS rn
    FROM unit_generation) WHERE rn = 1
), g1 AS (
  SELECT area_code, ts, lower(regexp_replace(trim(psr_type), '\s+', ' ', 'g')) AS t,
         coalesce(generation_mw, 0) AS g
  FROM g0
), gen AS (
  SELECT area_code, ts,
    sum(CASE WHEN t LIKE '%wind%' THEN g END) AS wind_mw,
    sum(CASE WHEN t LIKE '%solar%' THEN g END) AS solar_mw,
    sum(CASE WHEN t LIKE '%hard coal%' OR t LIKE '%brown coal%' OR t LIKE '%lignite%' OR t LIKE '%coal%' THEN g END) AS coal_mw,
    sum(CASE WHEN t LIKE '%fossil gas%' OR t LIKE '%gas%' THEN g END) AS gas_mw,
    sum(CASE WHEN t LIKE '%hydro%' THEN g END) AS hydro_mw
  FROM g1 GROUP BY area_code, ts
), aligned AS (
  SELECT coalesce(price.area_code, load.area_code, gen.area_code) AS area_code,
         coalesce(price.ts, load.ts, gen.ts) AS ts,
         price_eur_mwh, load_mw, wind_mw, solar_mw, coal_mw, gas_mw, hydro_mw
  FROM price
  FULL OUTER JOIN load ON price.area_code = load.area_code AND price.ts = load.ts
  FULL OUTER JOIN gen ON coalesce(price.area_code, load.area_code) = gen.area_code
                     AND coalesce(price.ts, load.ts) = gen.ts
)
SELECT * FROM aligned
