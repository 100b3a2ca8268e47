"""Hotspots, spatial clusters and incidents."""
