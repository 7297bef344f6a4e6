"""Silver layer: typed, deduplicated and validated rows, plus data quality audits of the cleaning step."""
