"""PySpark pipelines for image inspection of recording heads and maintenance of drive-test tables."""

__version__ = "0.1.0"
