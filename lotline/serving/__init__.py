"""Serving layer: exports, SQL views, business measures and report datasets."""
