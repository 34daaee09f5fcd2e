-- Rows that the default selection trains on, as CTE kept: price and selected features known, except
-- those of a generation source that the area never reports.
, hol AS (
  SELECT DISTINCT a.area_code, h.day FROM areas a JOIN holiday_days h ON h.country_code = a.country_code
), f AS (
  SELECT c.area_code, c.ts,
         CASE WHEN c.ts < TIMESTAMP '2023-12-31' THEN 'train'
              WHEN c.ts < TIMESTAMP '2024-06-30' THEN 'val' ELSE 'test' END AS split,
         c.price_eur_mwh,
         hour(c.ts) AS hour, isodow(c.ts) - 1 AS day_of_week, month(c.ts) AS month, weekofyear(c.ts) AS week_of_year,
         EXISTS (SELECT 1 FROM hol WHERE hol.area_code = c.area_code AND hol.day = CAST(c.ts AS DATE)) AS is_holiday,
         isodow(c.ts) - 1 < 5 AND NOT EXISTS (SELECT 1 FROM hol WHERE hol.area_code = c.area_code AND hol.day = CAST(c.ts AS DATE)) AS is_workday,
         (SELECT min(date_diff('day', CAST(c.ts AS DATE), h.day)) FROM hol h
           WHERE h.area_code = c.area_code AND h.day >= CAST(c.ts AS DATE)) AS days_to_next_holiday,
         (SELECT min(date_diff('day', h.day, CAST(c.ts AS DATE))) FROM hol h
           WHERE h.area_code = c.area_code AND h.day <= CAST(c.ts AS DATE)) AS days_since_last_holiday,
         lag(load_mw, 1) OVER w AS load_mw_lag1h,
         lag(solar_mw, 1) OVER w AS solar_mw_lag1h,
         lag(wind_mw, 1) OVER w AS wind_mw_lag1h,
         lag(price_eur_mwh, 1) OVER w AS lag_1h,
         lag(price_eur_mwh, 2) OVER w AS lag_2h,
         lag(price_eur_mwh, 3) OVER w AS lag_3h,
         lag(price_eur_mwh, 24) OVER w AS lag_24h,
         lag(price_eur_mwh, 48) OVER w AS lag_48h,
         lag(price_eur_mwh, 168) OVER w AS lag_168h,
         avg(price_eur_mwh) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_mean_24h,
         stddev_samp(price_eur_mwh) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_std_24h,
         avg(price_eur_mwh) OVER (w ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS rolling_mean_168h,
         stddev_samp(price_eur_mwh) OVER (w ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS rolling_std_168h
  FROM clean c
  WINDOW w AS (PARTITION BY c.area_code ORDER BY c.ts)
), kept AS (
  SELECT f.* FROM f JOIN b ON b.area_code = f.area_code
  WHERE price_eur_mwh IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL
    AND week_of_year IS NOT NULL AND is_holiday IS NOT NULL AND is_workday IS NOT NULL
    AND days_to_next_holiday IS NOT NULL AND days_since_last_holiday IS NOT NULL
    AND load_mw_lag1h IS NOT NULL AND (solar_mw_lag1h IS NOT NULL OR NOT has_solar) AND (wind_mw_lag1h IS NOT NULL OR NOT has_wind)
    AND lag_1h IS NOT NULL AND lag_2h IS NOT NULL AND lag_3h IS NOT NULL AND lag_24h IS NOT NULL
    AND lag_48h IS NOT NULL AND lag_168h IS NOT NULL AND rolling_mean_24h IS NOT NULL
    AND rolling_std_24h IS NOT NULL AND rolling_mean_168h IS NOT NULL AND rolling_std_168h IS NOT NULL
)
