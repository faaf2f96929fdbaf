"""Exceptions raised when a job's input fails validation."""

from collections.abc import Iterable


class DataError(ValueError):
    """The input violates an assumption that the job depends on."""


class MissingColumnsError(DataError):
    """A file or DataFrame is missing columns required by its table's schema."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{source} lacks required columns: {', '.join(self.columns)}")


class MalformedFileError(DataError):
    """A CSV file can't be parsed because its record or field boundaries are ambiguous."""

    def __init__(self, file: str, reason: str):
        super().__init__(f"{file} is malformed: {reason}")


class ModelError(DataError):
    """Warehouse tables or views are missing, or exist with the wrong object type."""


class DuplicateKeyError(DataError):
    """A key that must be unique has duplicates, so joining on it would fan out rows."""


class GrainError(DataError):
    """The sales fact table doesn't have exactly one row per order line."""
