"""Queries for the dashboard model and the jobs that publish it."""
