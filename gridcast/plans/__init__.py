"""Jobs over the landed tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""
