"""Training data, models and scoring for congestion warnings and load forecasts."""
