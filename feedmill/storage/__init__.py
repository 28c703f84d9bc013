"""Storage layer: versioned Parquet tables, namespaces and scratch space."""
