"""Tests for the lotline package."""
