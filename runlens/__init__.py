"""Ingest, model and report on the diagnostic logs of data pipelines with Apache Spark."""

__version__ = "0.1.0"
