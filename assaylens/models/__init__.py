"""Fitted models: trends, change points, instrument effects, forecasts, classifiers and pattern mining."""
