"""Exceptions that stop a job deliberately, leaving its committed progress and tables unchanged."""


class JobStopped(RuntimeError):
    """Base class for expected job failures, whose message is reported without a stack trace."""


class UnreadableSourceError(JobStopped):
    """The topic is missing or corrupt."""


class InvalidStartPositionError(JobStopped):
    """The starting position for a new job is malformed or refers to another topic."""


class DataLossError(JobStopped):
    """Records expired before the job read them, and the job is configured to fail on data loss."""


class CheckpointMismatchError(JobStopped):
    """The checkpoint was written with different or unknown settings."""
