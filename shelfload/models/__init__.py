"""Models for imputation, matching and anomaly detection, all trained by grouped aggregation."""
