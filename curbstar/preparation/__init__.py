"""Cleaning, key generation and geography imputation for raw reports."""
