"""Gradient-boosted tree models, their metrics and importances."""
