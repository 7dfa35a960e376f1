"""Validate, store, report on and monitor the logs of a server fleet with Apache Spark."""

__version__ = "0.1.0"
