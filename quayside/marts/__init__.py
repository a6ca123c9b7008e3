"""Dimension and fact tables for analytics, loaded from landed tables."""
