"""Column expressions: JSON post parsing, text tests, time buckets."""
