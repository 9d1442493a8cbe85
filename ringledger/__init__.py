"""Ringledger: validate, store and analyse voice agent call logs on Apache Spark."""

__version__ = "0.1.0"
