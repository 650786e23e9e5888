"""Detect data quality issues that static rules miss, using sketches, sampling, entity resolution and models."""
