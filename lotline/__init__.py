"""Lotline: a governed bronze, silver and gold lakehouse for drug supply and safety data, on Spark."""
