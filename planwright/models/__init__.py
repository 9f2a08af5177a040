"""Fitted models: forecasts, price statistics, segments and risk scores."""
