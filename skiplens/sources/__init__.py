"""Readers and writers for the claim feeds: parquet tables, CSV, nested documents, text export."""
