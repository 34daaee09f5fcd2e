-- Trailing 24- and 168-row mean and sample deviation of the price, current row included.
-- include cleaned_market.sql
SELECT area_code, ts,
  avg(price_eur_mwh) OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_mean_24h,
  stddev_samp(price_eur_mwh) OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_std_24h,
  avg(price_eur_mwh) OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS rolling_mean_168h,
  stddev_samp(price_eur_mwh) OVER (PARTITION BY area_code ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS rolling_std_168h
FROM clean
