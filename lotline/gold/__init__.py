"""The star schema: dimensions, facts and monthly summaries."""
