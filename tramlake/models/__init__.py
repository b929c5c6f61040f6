"""Prediction and clustering models, trained on historical data and scored on later data."""
