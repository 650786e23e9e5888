"""Tallyward builds a layered warehouse of healthcare visits on Spark and validates its data."""

__version__ = "0.1.0"
