"""Models for booking propensity, ride duration, user segments, event gaps and anomaly detection."""
