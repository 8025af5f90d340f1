"""Exceptions for job failures caused by input data or the environment."""


class ReelpulseError(RuntimeError):
    """Base class for errors that jobs raise explicitly."""


class MissingInputError(ReelpulseError):
    """A required table, file or document does not exist."""


class EmptyInputError(ReelpulseError):
    """The input exists but contains no data to process."""


class ConflictError(ReelpulseError):
    """A concurrent writer modified the same dates. Nothing was committed, so the job is safe to retry."""


class ConfigurationError(ReelpulseError):
    """A required setting is missing or invalid."""
