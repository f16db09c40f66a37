"""Exceptions that callers are expected to handle."""

from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple


class ColumnDefect(NamedTuple):
    """A defect in a source column. ``values`` is the number of affected values, if counted."""

    column: str
    kind: Literal["missing_column", "bad_type", "bad_value", "mixed_files"]
    values: int = 0
    detail: str = ""


def format_validation_errors(
    violations: Mapping[str, int], defects: Iterable[ColumnDefect]
) -> str:
    """Format column defects and rule violations as a comma-separated string."""
    column_errors = (
        f"{defect.kind}:{defect.column} ({defect.detail or defect.values})"
        for defect in sorted(defects)
    )
    rule_errors = (f"{rule} ({count})" for rule, count in sorted(violations.items()))
    return ", ".join([*column_errors, *rule_errors])


class DarkhoursError(Exception):
    """Base class for all errors that the library raises explicitly."""


class UnknownLayout(DarkhoursError):
    """A file's schema matches neither published layout."""


class RejectedRelease(DarkhoursError):
    """A release violates a blocking validation rule and cannot be loaded.

    ``damaged_columns`` maps each source column that is missing or cannot be cast to the number of
    values that would be lost. Each column defect is also included in ``violations``.
    """

    def __init__(
        self,
        release_name: str,
        violations: Mapping[str, int],
        defects: Iterable[ColumnDefect] = (),
    ):
        self.release_name = release_name
        self.damage = sorted(defects)
        self.damaged_columns = {defect.column: defect.values for defect in self.damage}
        column_violations = {
            f"{defect.kind}:{defect.column}": defect.values or 1
            for defect in self.damage
        }
        self.violations = dict(sorted({**violations, **column_violations}.items()))
        error_summary = format_validation_errors(violations, self.damage)
        super().__init__(f"{release_name} breaks these rules: {error_summary}")


class UnreadableRelease(RejectedRelease):
    """Reading the release file at ``path`` failed with a non-retryable error."""

    def __init__(self, release_name: str, path: str, reason: str):
        super().__init__(release_name, {"unreadable_file": 1})
        self.path, self.fault = path, reason
        self.args = (f"{self.args[0]}; {path}: {reason}",)


class UnknownState(DarkhoursError):
    """A municipality code's prefix does not match any state."""


class StoreStateError(DarkhoursError):
    """The store is not in the state that a job requires, for example it has no successful run."""


class InvalidRequest(DarkhoursError, ValueError):
    """An argument has an invalid value."""


class NotFound(DarkhoursError, LookupError):
    """A report was requested for a period without detections, or for an unknown unit."""


class MissingSharedFolder(DarkhoursError):
    """A cluster session has no shared folder configured that all executors can access."""


class ConvergenceError(DarkhoursError):
    """Model fitting stopped before converging."""
