"""Aspect-level sentiment analytics for customer reviews, and triage of tender notices, on Apache Spark."""

__version__ = "0.1.0"
