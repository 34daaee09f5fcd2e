-- Price rows delivered between 2023-12-01 00:00 and 2024-01-31 23:00 inclusive.
SELECT * FROM price_feed
WHERE delivery_start BETWEEN TIMESTAMP '2023-12-01 00:00:00' AND TIMESTAMP '2024-01-31 23:00:00'
