"""Queries that ingest CSV exports and publish the star schema."""
