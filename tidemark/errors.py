"""Exceptions that a job's caller is expected to handle."""


class TidemarkError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class ConfigurationError(TidemarkError):
    """A session setting or an argument prevents the job from running safely."""


class MissingInputError(TidemarkError):
    """A required table, file, model or artifact is missing."""


class WriteConflictError(TidemarkError):
    """Another writer committed to the same table first."""


class QualityGateError(TidemarkError):
    """An error-level data quality check failed. Raised after the report is written."""


class TrainingError(TidemarkError):
    """Training failed. Any previously published model remains active."""
