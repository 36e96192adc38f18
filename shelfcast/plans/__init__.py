"""Composed jobs: the panel, scoring, training, forecasting and one job per named query."""
