-- Per area: Pearson correlation of mean wind speed and wind output over hours with both.
-- include cleaned_market.sql
, r_w AS (
  SELECT response_id, lower(trim(location)) AS location, area_code, requested_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.hourly') END AS hourly
  FROM weather_responses
), arrays AS (
  SELECT response_id, location, requested_at,
         CASE WHEN json_type(hourly, '$.time') = 'ARRAY' THEN json_extract_string(hourly, '$.time[*]') END AS t,
         CASE WHEN json_type(hourly, '$.temperature_2m') = 'ARRAY' THEN json_extract(hourly, '$.temperature_2m[*]') END AS v1,
         CASE WHEN json_type(hourly, '$.wind_speed_100m') = 'ARRAY' THEN json_extract(hourly, '$.wind_speed_100m[*]') END AS v2,
         CASE WHEN json_type(hourly, '$.shortwave_radiation') = 'ARRAY' THEN json_extract(hourly, '$.shortwave_radiation[*]') END AS v3,
         CASE WHEN json_type(hourly, '$.cloud_cover') = 'ARRAY' THEN json_extract(hourly, '$.cloud_cover[*]') END AS v4,
         CASE WHEN json_type(hourly, '$.precipitation') = 'ARRAY' THEN json_extract(hourly, '$.precipitation[*]') END AS v5
  FROM r_w
), accepted AS (
  SELECT * FROM arrays
  WHERE t IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL
    AND v5 IS NOT NULL AND len(list_distinct(t)) = len(t)
), rows AS (
  SELECT response_id, location, requested_at, i, t[i] AS tt, v1[i] AS e1, v2[i] AS e2, v3[i] AS e3, v4[i] AS e4, v5[i] AS e5
  FROM accepted, LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i)
)
, parsed AS (
SELECT response_id, location, requested_at, try_strptime(tt, '%Y-%m-%dT%H:%M') AS ts,
       CASE WHEN json_type(e1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e1 AS DOUBLE) END AS temperature_2m,
       CASE WHEN json_type(e2) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e2 AS DOUBLE) END AS wind_speed_100m,
       CASE WHEN json_type(e3) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e3 AS DOUBLE) END AS shortwave_radiation,
       CASE WHEN json_type(e4) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e4 AS DOUBLE) END AS cloud_cover,
       CASE WHEN json_type(e5) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e5 AS DOUBLE) END AS precipitation
FROM rows
), history AS (
  SELECT location, ts, temperature_2m, wind_speed_100m, shortwave_radiation, cloud_cover, precipitation, response_id FROM (
    SELECT *, row_number() OVER (PARTITION BY location, ts ORDER BY requested_at DESC, response_id DESC) AS rn FROM parsed)
  WHERE rn = 1
), locs AS (
  SELECT DISTINCT lower(trim(location)) AS location, area_code,
         split_part(lower(trim(location)), '-', -1) AS slot FROM weather_responses
), wide AS (
  SELECT l.area_code, h.ts,
    max(CASE WHEN l.slot = 'wx0' THEN h.temperature_2m END) AS wx0__temperature_2m,
    max(CASE WHEN l.slot = 'wx0' THEN h.wind_speed_100m END) AS wx0__wind_speed_100m,
    max(CASE WHEN l.slot = 'wx0' THEN h.shortwave_radiation END) AS wx0__shortwave_radiation,
    max(CASE WHEN l.slot = 'wx0' THEN h.cloud_cover END) AS wx0__cloud_cover,
    max(CASE WHEN l.slot = 'wx0' THEN h.precipitation END) AS wx0__precipitation,
    max(CASE WHEN l.slot = 'wx1' THEN h.temperature_2m END) AS wx1__temperature_2m,
    max(CASE WHEN l.slot = 'wx1' THEN h.wind_speed_100m END) AS wx1__wind_speed_100m,
    max(CASE WHEN l.slot = 'wx1' THEN h.shortwave_radiation END) AS wx1__shortwave_radiation,
    max(CASE WHEN l.slot = 'wx1' THEN h.cloud_cover END) AS wx1__cloud_cover,
    max(CASE WHEN l.slot = 'wx1' THEN h.precipitation END) AS wx1__precipitation
  FROM history h JOIN locs l ON l.location = h.location GROUP BY l.area_code, h.ts
)
, speed AS (
  SELECT l.area_code, h.ts, avg(h.wind_speed_100m) AS speed
  FROM history h JOIN locs l ON l.location = h.location
  GROUP BY l.area_code, h.ts
), pairs AS (
  SELECT coalesce(s.area_code, g.area_code) AS area_code, s.speed, g.wind_mw
  FROM speed s FULL OUTER JOIN gen g ON g.area_code = s.area_code AND g.ts = s.ts
), stats AS (
  SELECT area_code, count(*) FILTER (WHERE speed IS NOT NULL AND wind_mw IS NOT NULL) AS pairs,
         covar_samp(speed, wind_mw) FILTER (WHERE speed IS NOT NULL AND wind_mw IS NOT NULL) AS c,
         stddev_samp(speed) FILTER (WHERE speed IS NOT NULL AND wind_mw IS NOT NULL) AS sx,
         stddev_samp(wind_mw) FILTER (WHERE speed IS NOT NULL AND wind_mw IS NOT NULL) AS sy
  FROM pairs GROUP BY area_code
), rr AS (
  SELECT area_code, pairs, CASE WHEN pairs >= 2 AND sx * sy <> 0 THEN c / (sx * sy) END AS r FROM stats
)
SELECT area_code, pairs, r, r IS NULL OR abs(r) < 0.05 AS likely_misaligned FROM rr
