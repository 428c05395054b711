"""Forecasting, scoring and planning models built from relay logs."""
