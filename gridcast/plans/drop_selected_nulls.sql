-- Feature rows whose target and every selected feature are known.
-- Built on the cleaned hourly table with the default feature selection (calendar, holiday
-- distances, lagged load/solar/wind, price lags and rolling statistics) and date splits
-- (train before 2023-12-31, validation before 2024-06-30).
-- include cleaned_market.sql
-- include selected_rows.sql
SELECT area_code, ts, price_eur_mwh FROM kept
