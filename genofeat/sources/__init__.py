"""Readers and writers for tables, encoded records, record files and predictions."""
