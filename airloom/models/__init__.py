"""Model training and forecasting jobs that consume the features."""
