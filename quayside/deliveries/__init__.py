"""Validate, parse and track delivered CSV files. Inputs are packed folders; see ``sources.delimited``."""
