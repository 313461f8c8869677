"""Exceptions that callers can handle separately from Spark errors."""

from collections.abc import Mapping


class DataQualityError(RuntimeError):
    """A job failed its data quality checks; `findings` maps each finding type to its count."""

    def __init__(self, findings: Mapping[str, int]):
        self.findings = dict(findings)
        super().__init__(
            "stopped by "
            + ", ".join(f"{name} ({count})" for name, count in findings.items())
        )


class ColumnMismatchError(ValueError):
    """A table's columns do not match the expected schema."""


class MissingTableError(LookupError):
    """A required table is missing or was only partially written."""


class NetworkChangedError(ValueError):
    """The network supplied with the orders differs from the one used to price the stored assignment."""
