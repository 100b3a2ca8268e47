"""Measure queries with grouping, slicers and time intelligence."""
