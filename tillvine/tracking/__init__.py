"""Training runs, the model registry and serving logs, stored and queried as tables."""
