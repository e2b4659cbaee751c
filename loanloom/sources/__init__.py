"""Readers and writers for CSV deliveries, relational databases, the Parquet lake and the catalog."""
