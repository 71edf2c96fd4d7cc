"""Training, tuning and inference for binary classifiers on data with a 0/1 ``label`` column."""
