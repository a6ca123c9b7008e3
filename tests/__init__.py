"""Tests for the quayside library."""
