"""Exceptions that fail a job before it publishes invalid output."""


class CheckFailed(RuntimeError):
    """Raised when a job's output fails validation."""


class SignatureMismatch(ValueError):
    """Raised when a table does not provide a model's required inputs."""


def ensure(condition: bool, message: str) -> None:
    """Raise :class:`CheckFailed` with ``message`` if ``condition`` is false."""
    if not condition:
        raise CheckFailed(message)
