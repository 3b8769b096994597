"""Readers and writers for tables, vendor files, datasets, predictions and models."""
