"""Customer features and churn labels, computed from customers and their transactions."""
