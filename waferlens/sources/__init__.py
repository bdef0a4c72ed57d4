"""Readers and writers: Parquet tables, CSV manifests, image folders, downloads and SQL databases."""
