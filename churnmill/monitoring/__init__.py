"""Monitoring, dashboards and alerts for features, predictions, endpoints and job runs."""
