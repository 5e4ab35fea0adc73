"""Job exceptions and error formatting for logs."""

MAX_ERROR_LENGTH = 4000


class JobFailed(RuntimeError):
    """Raised when a job executes normally but detects a failed run, such as a failed validation check."""


def format_error(error: BaseException) -> str:
    """Return the exception type and message, truncated to the maximum length stored in the logs and registry."""
    return f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]
