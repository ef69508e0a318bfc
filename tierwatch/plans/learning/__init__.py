"""Statistics and models: factor diagnostics, segmentation, anomaly detection and forecasting."""
