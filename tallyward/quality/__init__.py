"""Declarative data quality checks for any DataFrame. Invalid data is reported; misconfigured checks raise."""
