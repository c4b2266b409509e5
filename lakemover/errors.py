"""Exceptions and validation checks shared across jobs."""

from __future__ import annotations


class TableExists(Exception):
    """Raised when creating a table that already exists."""


class ProtectedData(Exception):
    """Raised when a step would drop data that the job does not own."""


class CountMismatch(Exception):
    """Raised when a table's row count differs from the number of rows written to it."""


def validate_count(label: str, actual: int | None, expected: int | None) -> None:
    """Raise `CountMismatch` if the counts differ. Skip the check if `expected` is None."""
    if expected not in (None, actual):
        raise CountMismatch(f"{label} should hold {expected} rows but holds {actual}")
