"""Supported write modes and overwrite scopes."""

from __future__ import annotations

WRITE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
# An overwrite replaces everything (static), or only the partitions in the new rows (dynamic).
OVERWRITE_SCOPES = ("static", "dynamic")


class WriteRejectedError(ValueError):
    """Raised when a write is rejected before any data is modified."""


def validate_write_mode(mode: str) -> str:
    """Validate ``mode`` and return it in lowercase."""
    if mode.lower() not in WRITE_MODES:
        raise WriteRejectedError(
            f"Unknown write mode {mode!r}; use one of {WRITE_MODES}"
        )
    return mode.lower()


def validate_overwrite_scope(scope: str) -> str:
    if scope not in OVERWRITE_SCOPES:
        raise WriteRejectedError(
            f"Unknown overwrite scope {scope!r}; use one of {OVERWRITE_SCOPES}"
        )
    return scope
