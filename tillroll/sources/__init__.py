"""Data sources and sinks: CSV deliveries, Parquet snapshots, catalog tables and databases."""
