"""Column functions: label rules, time buckets, display texts and JSON payloads, JSON type checks."""
