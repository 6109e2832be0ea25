"""Exceptions raised by Starmart jobs."""


class StarmartError(Exception):
    """Base class for all Starmart exceptions."""


class NoMonthError(StarmartError):
    """The source has no month at or before the requested date."""


class BadSourceError(StarmartError):
    """An input has a missing column, a value that cannot be cast, or a duplicate lookup id."""


class MissingColumnError(BadSourceError):
    """A file or table is missing a required trip column."""


class UnreadableFileError(BadSourceError):
    """A file is corrupt or is not a Parquet file."""


class ConvergenceError(StarmartError):
    """A model did not converge within its iteration limit."""


class TargetBusyError(StarmartError):
    """Another run is writing to the same target."""


class ReconciliationError(StarmartError):
    """Published tables do not reconcile with their source."""
