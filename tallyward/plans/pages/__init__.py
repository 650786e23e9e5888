"""Extract tables from stored report pages and reconcile them against their source marts."""
