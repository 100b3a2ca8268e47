"""Streaming jobs, run over a replay of the stored input."""
