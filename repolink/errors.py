"""Exceptions raised to abort a job."""


class RepolinkError(Exception):
    """Base class for errors raised by this package."""


class InvalidInput(RepolinkError):
    """An input is missing or malformed, and continuing could delete valid data."""


class InvalidSetting(RepolinkError, ValueError):
    """A setting or run id is invalid."""


class DeleteLimitExceeded(RepolinkError):
    """A plan would delete a larger fraction of a table than the settings allow."""


class CommitConflict(RepolinkError):
    """Another run committed after this one started, so this run is based on a stale version."""


def check_delete_limit(
    max_fraction: float, n_deleted: int, n_total: int, job_name: str
) -> None:
    """Raise ``DeleteLimitExceeded`` if a job would delete more than ``max_fraction`` of the total."""
    deleted_fraction = n_deleted / n_total if n_total else 0
    if deleted_fraction > max_fraction:
        raise DeleteLimitExceeded(
            f"{job_name} would delete {deleted_fraction:.1%}, which is too much"
        )
