"""Exceptions that abort a job before it can corrupt a table."""

from typing import TypeVar

T = TypeVar("T")


class LakeError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingSettingError(LakeError):
    """A required path or name is missing or empty."""


class MissingTableError(LakeError):
    """A required table has never been written."""


class TableConflictError(LakeError):
    """A write target is not in the state the writer expects."""


class BadValueError(LakeError):
    """A load in strict mode encountered an unparseable value."""


class SplitBatchError(LakeError):
    """A batch that must be validated as a unit was split and can no longer be reassembled."""


class RowCountError(LakeError):
    """A rewrite that must preserve every row changed the row count."""


def required(value: T | None, setting_name: str) -> T:
    """Return ``value``, or raise `MissingSettingError` if it is missing or empty."""
    if not value:
        raise MissingSettingError(f"{setting_name} is required")
    return value
