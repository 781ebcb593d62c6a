"""Global forecasting models, trained across all products."""
