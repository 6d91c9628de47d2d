"""Base exception for expected job failures."""


class JobError(Exception):
    """Raised when a job rejects its input or fails a check. The message is meant for operators."""
