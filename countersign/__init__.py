"""Spark jobs for model sign-off reporting, constrained table loading and release deployment."""

__version__ = "0.1.0"
