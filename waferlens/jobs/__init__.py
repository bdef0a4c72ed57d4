"""Batch jobs that read, transform and write data, parameterized by path, model and date."""
