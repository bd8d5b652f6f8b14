"""Curve fitting, forecasting and clustering for per-location time series."""
