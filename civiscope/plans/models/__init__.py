"""Forecasts and other fitted models. Each is trained before a cutoff and applied after it."""
