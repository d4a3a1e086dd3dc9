"""Risk classifiers and anomaly detection, with supporting feature encoding, data splitting and metrics."""
