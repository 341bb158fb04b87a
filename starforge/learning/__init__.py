"""Models trained on the star schemas: arrival regressions and forecasts, and listener models."""
