"""Training, tuning, evaluating, registering and applying churn models."""
