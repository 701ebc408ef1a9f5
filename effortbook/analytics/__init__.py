"""Issue graph analytics, approximate statistics, anomaly detection and forecasting."""
