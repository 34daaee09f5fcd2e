-- Cleaned hourly table: aligned feeds gridded, runs of at most two incomplete rows
-- forward-filled per column, every row still incomplete dropped.
-- include cleaned_market.sql
SELECT * FROM clean
