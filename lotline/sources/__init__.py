"""Readers and writers for landed tables, CSV folders, text files and SQL databases."""
