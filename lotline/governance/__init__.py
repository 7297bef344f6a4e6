"""Data governance: column masking, row-level security and classification tags."""
