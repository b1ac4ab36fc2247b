"""Exceptions that callers can handle."""


class TillsightError(Exception):
    """Base class for errors raised by this package."""


class TableError(TillsightError):
    """A table is missing or malformed."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"table '{table}' {reason}")
        self.table = table


class TooFewPointsError(TillsightError):
    """There are fewer distinct customers than the requested number of clusters."""


class UnreadableDateError(TillsightError):
    """A purchase date could not be parsed while cleaning in strict mode."""


class ConcurrentWriteError(TillsightError):
    """Two jobs wrote to one path concurrently. The later job had no effect and is safe to retry."""
