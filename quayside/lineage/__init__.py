"""Dataset lineage, load health checks and duration prediction based on job run history."""
