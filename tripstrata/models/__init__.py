"""Models trained on trip data for prediction, imputation and anomaly detection."""
