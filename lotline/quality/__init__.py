"""Table-level data quality checks, the result log, and the quality gate that fails a job on bad data."""
