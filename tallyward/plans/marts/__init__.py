"""Jobs that compute, publish and report on the aggregate marts."""
