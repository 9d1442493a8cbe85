"""Models trained on stored calls for call scheduling, prediction and anomaly detection."""
