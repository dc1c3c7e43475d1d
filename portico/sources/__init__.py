"""Scans, sources and sinks: CSV and Parquet inputs, bronze, legacy JSON, table writers, JDBC."""
