-- Each covariate replaced by its value one row earlier in the area; raw columns dropped.
-- include cleaned_market.sql
SELECT area_code, ts, price_eur_mwh,
  lag(coal_mw, 1) OVER (PARTITION BY area_code ORDER BY ts) AS coal_mw_lag1h,
  lag(gas_mw, 1) OVER (PARTITION BY area_code ORDER BY ts) AS gas_mw_lag1h,
  lag(hydro_mw, 1) OVER (PARTITION BY area_code ORDER BY ts) AS hydro_mw_lag1h,
  lag(load_mw, 1) OVER (PARTITION BY area_code ORDER BY ts) AS load_mw_lag1h,
  lag(solar_mw, 1) OVER (PARTITION BY area_code ORDER BY ts) AS solar_mw_lag1h,
  lag(wind_mw, 1) OVER (PARTITION BY area_code ORDER BY ts) AS wind_mw_lag1h
FROM clean
