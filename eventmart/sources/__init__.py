"""Where data comes from and goes to: archives, landing CSVs, staged Parquet, warehouse tables."""
