"""Spark ML models for forecasting next-hour demand and imputing missing fields and distances."""
