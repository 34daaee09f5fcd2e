-- Hourly rows of accepted weather responses: bodies that are JSON objects with hourly.time and
-- all five variables and no repeated time; non-numeric elements are null.
WITH r AS (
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
  FROM r
), accepted AS (
  SELECT * FROM arrays
  WHERE t IS NOT NULL AND v1 IS NOT NULL AND v2 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL
    AND v5 IS NOT NULL AND len(list_distinct(t)) = len(t)
), rows AS (
  SELECT response_id, location, requested_at, i, t[i] AS tt, v1[i] AS e1, v2[i] AS e2, v3[i] AS e3, v4[i] AS e4, v5[i] AS e5
  FROM accepted, LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i)
)
SELECT response_id, location, try_strptime(tt, '%Y-%m-%dT%H:%M') AS ts,
       CASE WHEN json_type(e1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e1 AS DOUBLE) END AS temperature_2m,
       CASE WHEN json_type(e2) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e2 AS DOUBLE) END AS wind_speed_100m,
       CASE WHEN json_type(e3) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e3 AS DOUBLE) END AS shortwave_radiation,
       CASE WHEN json_type(e4) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e4 AS DOUBLE) END AS cloud_cover,
       CASE WHEN json_type(e5) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e5 AS DOUBLE) END AS precipitation
FROM rows
