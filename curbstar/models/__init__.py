"""Dimensional models and their measures."""
