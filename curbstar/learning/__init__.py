"""Forecasting, risk scoring and site recommendation models trained on historical reports."""
