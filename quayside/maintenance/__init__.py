"""Maintenance for ingested tables: deduplicate rows, roll back loads and process erasure requests."""
