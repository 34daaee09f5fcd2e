-- Deduplicated unit generation summed into five sources per area and hour.
WITH g0 AS (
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
)
SELECT area_code, ts, wind_mw, solar_mw, coal_mw, gas_mw, hydro_mw FROM gen
