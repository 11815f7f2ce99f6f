"""Medication-adherence analytics on Apache Spark: load, score, train, predict and report."""

__version__ = "0.1.0"
