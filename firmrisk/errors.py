"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when the input data or arguments are invalid for the requested computation."""


class FitError(RuntimeError):
    """Raised when a model has no unique, finite estimate for the given data."""
