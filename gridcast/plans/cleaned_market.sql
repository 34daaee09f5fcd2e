-- The cleaned hourly table, as CTE clean: aligned feeds on each area's grid, short gaps filled.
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
), b AS (
  SELECT area_code, min(ts) AS lo, max(ts) AS hi,
         count(wind_mw) > 0 AS has_wind, count(solar_mw) > 0 AS has_solar, count(coal_mw) > 0 AS has_coal, count(gas_mw) > 0 AS has_gas, count(hydro_mw) > 0 AS has_hydro
  FROM aligned GROUP BY area_code
), grid AS (
  SELECT b.area_code, x.ts, a.price_eur_mwh, a.load_mw, a.wind_mw, a.solar_mw, a.coal_mw, a.gas_mw, a.hydro_mw,
         has_wind, has_solar, has_coal, has_gas, has_hydro
  FROM b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS ts) x
  LEFT JOIN aligned a ON a.area_code = b.area_code AND a.ts = x.ts
), runs AS (
  SELECT *, sum(CASE WHEN inc THEN 0 ELSE 1 END)
              OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
  FROM (SELECT *, (price_eur_mwh IS NULL OR load_mw IS NULL OR has_wind AND wind_mw IS NULL OR has_solar AND solar_mw IS NULL
                   OR has_coal AND coal_mw IS NULL OR has_gas AND gas_mw IS NULL OR has_hydro AND hydro_mw IS NULL) AS inc FROM grid)
), lens AS (
  SELECT *, count(*) FILTER (WHERE inc) OVER (PARTITION BY area_code, rid) AS rlen FROM runs
), filled AS (
  SELECT area_code, ts, rid, inc, (inc AND rlen <= 2) AS fillable, has_wind, has_solar, has_coal, has_gas, has_hydro,
    CASE WHEN price_eur_mwh IS NULL AND inc AND rlen <= 2 THEN last_value(price_eur_mwh IGNORE NULLS) OVER (PARTITION BY area_code, rid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE price_eur_mwh END AS price_eur_mwh,
    CASE WHEN load_mw IS NULL AND inc AND rlen <= 2 THEN last_value(load_mw IGNORE NULLS) OVER (PARTITION BY area_code, rid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE load_mw END AS load_mw,
    CASE WHEN wind_mw IS NULL AND inc AND rlen <= 2 THEN last_value(wind_mw IGNORE NULLS) OVER (PARTITION BY area_code, rid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE wind_mw END AS wind_mw,
    CASE WHEN solar_mw IS NULL AND inc AND rlen <= 2 THEN last_value(solar_mw IGNORE NULLS) OVER (PARTITION BY area_code, rid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE solar_mw END AS solar_mw,
    CASE WHEN coal_mw IS NULL AND inc AND rlen <= 2 THEN last_value(coal_mw IGNORE NULLS) OVER (PARTITION BY area_code, rid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE coal_mw END AS coal_mw,
    CASE WHEN gas_mw IS NULL AND inc AND rlen <= 2 THEN last_value(gas_mw IGNORE NULLS) OVER (PARTITION BY area_code, rid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE gas_mw END AS gas_mw,
    CASE WHEN hydro_mw IS NULL AND inc AND rlen <= 2 THEN last_value(hydro_mw IGNORE NULLS) OVER (PARTITION BY area_code, rid ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE hydro_mw END AS hydro_mw
  FROM lens
), flagged AS (
  SELECT *, (fillable AND price_eur_mwh IS NOT NULL AND load_mw IS NOT NULL AND (NOT has_wind OR wind_mw IS NOT NULL)
             AND (NOT has_solar OR solar_mw IS NOT NULL) AND (NOT has_coal OR coal_mw IS NOT NULL) AND (NOT has_gas OR gas_mw IS NOT NULL)
             AND (NOT has_hydro OR hydro_mw IS NOT NULL)) AS is_imputed,
            (price_eur_mwh IS NOT NULL AND load_mw IS NOT NULL AND (NOT has_wind OR wind_mw IS NOT NULL)
             AND (NOT has_solar OR solar_mw IS NOT NULL) AND (NOT has_coal OR coal_mw IS NOT NULL) AND (NOT has_gas OR gas_mw IS NOT NULL)
             AND (NOT has_hydro OR hydro_mw IS NOT NULL)) AS complete
  FROM filled
)
, clean AS (
  SELECT area_code, ts, price_eur_mwh, load_mw, wind_mw, solar_mw, coal_mw, gas_mw, hydro_mw, is_imputed
  FROM flagged WHERE complete
)
