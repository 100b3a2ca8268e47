"""Machine learning forecasts, scores and recommendations."""
