"""Errors that callers are expected to handle."""


class InputError(ValueError):
    """Raised when the input is invalid for an analysis. The message describes the problem."""


class PublishError(RuntimeError):
    """Raised when an output location has no published version or cannot accept a new one."""
