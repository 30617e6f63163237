"""Readers and writers for input tables, CSV deliveries, Parquet layers, the quality log and SQL warehouses."""
