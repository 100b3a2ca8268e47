"""Batch jobs that build, validate and publish tables."""
