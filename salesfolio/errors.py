"""Errors that stop a job before it writes anything."""


class SourceError(ValueError):
    """Raised when an input does not have the structure that the jobs require."""
