"""Source data readers for Parquet tables, landed JSON batches and finance sheets."""
