"""Scans and sinks: Parquet tables, landed JSON documents, published tables."""
