"""vitalstream: Spark jobs for database change feeds of patient vital signs.

The package decodes change-capture envelopes into typed readings, labels
them with ordered threshold rules, keeps peak and latest values per
patient, rebuilds source tables from their change feeds and delivers the
results to tables, JDBC databases, HTTP endpoints and the console.  Every
transform takes and returns DataFrames, so the same definition runs in
batch and in Structured Streaming.
"""

__all__ = ["schemas"]
