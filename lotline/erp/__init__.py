"""The ERP batch master: extracts, the current version of each batch, and reconciliation."""
