"""Data quality checks for validating a migration."""
