-- The full feature table of the cleaned hourly table: calendar, holiday distances, covariates
-- lagged one row, weather of both locations, price lags, rolling statistics and smoothed
-- differences, warm-up nulls kept.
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
, hol AS (
  SELECT DISTINCT a.area_code, h.day FROM areas a JOIN holiday_days h ON h.country_code = a.country_code
), base AS (
  SELECT c.*, w.wx0__temperature_2m, w.wx0__wind_speed_100m, w.wx0__shortwave_radiation, w.wx0__cloud_cover, w.wx0__precipitation, w.wx1__temperature_2m, w.wx1__wind_speed_100m, w.wx1__shortwave_radiation, w.wx1__cloud_cover, w.wx1__precipitation,
    avg(c.price_eur_mwh) OVER (PARTITION BY c.area_code ORDER BY c.ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    avg(c.price_eur_mwh) OVER (PARTITION BY c.area_code ORDER BY c.ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS s6,
    avg(c.price_eur_mwh) OVER (PARTITION BY c.area_code ORDER BY c.ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS s12
  FROM clean c LEFT JOIN wide w ON w.area_code = c.area_code AND w.ts = c.ts
), ft AS (
  SELECT b.area_code, b.ts, b.price_eur_mwh, b.is_imputed,
         hour(b.ts) AS hour, isodow(b.ts) - 1 AS day_of_week, month(b.ts) AS month, weekofyear(b.ts) AS week_of_year,
         EXISTS (SELECT 1 FROM hol WHERE hol.area_code = b.area_code AND hol.day = CAST(b.ts AS DATE)) AS is_holiday,
         isodow(b.ts) - 1 < 5 AND NOT EXISTS (SELECT 1 FROM hol WHERE hol.area_code = b.area_code AND hol.day = CAST(b.ts AS DATE)) AS is_workday,
         (SELECT min(date_diff('day', CAST(b.ts AS DATE), h.day)) FROM hol h
           WHERE h.area_code = b.area_code AND h.day >= CAST(b.ts AS DATE)) AS days_to_next_holiday,
         (SELECT min(date_diff('day', h.day, CAST(b.ts AS DATE))) FROM hol h
           WHERE h.area_code = b.area_code AND h.day <= CAST(b.ts AS DATE)) AS days_since_last_holiday,
         lag(coal_mw, 1) OVER w AS coal_mw_lag1h,
         lag(gas_mw, 1) OVER w AS gas_mw_lag1h,
         lag(hydro_mw, 1) OVER w AS hydro_mw_lag1h,
         lag(load_mw, 1) OVER w AS load_mw_lag1h,
         lag(solar_mw, 1) OVER w AS solar_mw_lag1h,
         lag(wind_mw, 1) OVER w AS wind_mw_lag1h,
         wx0__temperature_2m,
         wx0__wind_speed_100m,
         wx0__shortwave_radiation,
         wx0__cloud_cover,
         wx0__precipitation,
         wx1__temperature_2m,
         wx1__wind_speed_100m,
         wx1__shortwave_radiation,
         wx1__cloud_cover,
         wx1__precipitation,
         lag(price_eur_mwh, 1) OVER w AS lag_1h,
         lag(price_eur_mwh, 2) OVER w AS lag_2h,
         lag(price_eur_mwh, 3) OVER w AS lag_3h,
         lag(price_eur_mwh, 24) OVER w AS lag_24h,
         lag(price_eur_mwh, 48) OVER w AS lag_48h,
         lag(price_eur_mwh, 168) OVER w AS lag_168h,
         avg(price_eur_mwh) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_mean_24h,
         stddev_samp(price_eur_mwh) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_std_24h,
         avg(price_eur_mwh) OVER (w ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS rolling_mean_168h,
         stddev_samp(price_eur_mwh) OVER (w ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS rolling_std_168h,
         s3 - lag(s3, 1) OVER w AS price_eur_mwh_diff_1_w3,
         s6 - lag(s6, 1) OVER w AS price_eur_mwh_diff_1_w6,
         s12 - lag(s12, 1) OVER w AS price_eur_mwh_diff_1_w12,
         s3 - lag(s3, 2) OVER w AS price_eur_mwh_diff_2_w3,
         s6 - lag(s6, 2) OVER w AS price_eur_mwh_diff_2_w6,
         s12 - lag(s12, 2) OVER w AS price_eur_mwh_diff_2_w12
  FROM base b
  WINDOW w AS (PARTITION BY b.area_code ORDER BY b.ts)
)
SELECT area_code, ts, price_eur_mwh, is_imputed, hour, day_of_week, month, week_of_year, is_holiday, is_workday, days_to_next_holiday, days_since_last_holiday, coal_mw_lag1h, gas_mw_lag1h, hydro_mw_lag1h, load_mw_lag1h, solar_mw_lag1h, wind_mw_lag1h, wx0__temperature_2m, wx0__wind_speed_100m, wx0__shortwave_radiation, wx0__cloud_cover, wx0__precipitation, wx1__temperature_2m, wx1__wind_speed_100m, wx1__shortwave_radiation, wx1__cloud_cover, wx1__precipitation, lag_1h, lag_2h, lag_3h, lag_24h, lag_48h, lag_168h, rolling_mean_24h, rolling_std_24h, rolling_mean_168h, rolling_std_168h, price_eur_mwh_diff_1_w3, price_eur_mwh_diff_1_w6, price_eur_mwh_diff_1_w12, price_eur_mwh_diff_2_w3, price_eur_mwh_diff_2_w6, price_eur_mwh_diff_2_w12 FROM ft
