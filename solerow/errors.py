"""Exceptions raised by the library."""


class SchemaError(ValueError):
    """The input schema is incompatible with the job. Raised before any data is read."""


class DestinationError(ValueError):
    """Writing to the destination would overwrite data or interfere with the job's source."""


class VerificationError(RuntimeError):
    """The written output failed verification and was not published."""


class NotConvergedError(RuntimeError):
    """An iterative job reached its iteration limit without converging."""
