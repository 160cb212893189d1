"""Models trained on historical traffic: forecasting, risk scoring, segmentation and anomaly detection."""
