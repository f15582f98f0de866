"""Readers for topic records, files and databases."""
