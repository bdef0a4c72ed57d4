"""NumPy utilities for processing small batches of images inside Spark tasks."""
