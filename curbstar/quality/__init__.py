"""Data quality profiles, gates and audits."""
