"""Outputs: a versioned keyed Parquet store, HTTP delivery and JDBC appends."""
