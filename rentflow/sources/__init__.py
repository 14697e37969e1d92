"""Typed Parquet sources and sinks for the rental tables and request feeds."""
