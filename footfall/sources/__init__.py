"""Data sources and sinks: input tables, JDBC databases, versioned Parquet tables and scratch storage."""
