"""Read the star schema from Parquet or CSV, register it as SQL views, and store results."""
