"""Exceptions that callers can catch and handle."""


class SourceNotFoundError(FileNotFoundError):
    """Raised when a source or one of its expected tables does not exist."""


class MissingColumnError(ValueError):
    """Raised when a table is missing a column required by a job or model."""


class ModelNotFoundError(FileNotFoundError):
    """Raised when a model directory contains no saved model."""


class TooManyRowsError(ValueError):
    """Raised when a summary that must fit in application memory has too many rows."""
