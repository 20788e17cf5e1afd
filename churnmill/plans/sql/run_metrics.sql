SELECT DISTINCT * FROM {feature_runs}
