"""Restartable streaming jobs. Each run processes the data that has landed since the previous run, then stops."""
