"""Customer features, churn models and their monitoring as PySpark jobs."""

__version__ = "0.1.0"
