"""Exceptions that a caller can resolve by correcting the inputs or configuration."""


class SitecatError(Exception):
    """Base class for errors that abort a job. The CLI reports them without a stack trace."""


class MissingInputError(SitecatError):
    """A required table, column or upstream stage is missing or empty."""


class CorruptInputError(SitecatError):
    """A file cannot be read without dropping or corrupting rows."""


class UnexpectedSchemaError(CorruptInputError):
    """A file is valid JSON but does not match the reporting server's response schema."""


class ConfigurationError(SitecatError, ValueError):
    """A setting or parameter is missing or invalid."""
