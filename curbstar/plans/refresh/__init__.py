"""Incremental batch refresh of stored tables from the change feed."""
