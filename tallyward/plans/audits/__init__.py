"""Warehouse audits: single-table checks, cross-layer reconciliation and published mart checks."""
