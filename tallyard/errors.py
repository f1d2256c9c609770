"""Exceptions for invalid inputs and configuration."""


class TallyardError(Exception):
    """Base class for errors that the user can fix by changing an input or a setting."""


class MissingInputError(TallyardError):
    """Raised when an input location contains no data."""


class MissingColumnError(TallyardError):
    """Raised when an input is missing a required column."""


class CheckpointMismatchError(TallyardError):
    """Raised when a streaming table does not match its checkpoint."""


class SharedFolderError(TallyardError):
    """Raised when a cluster session has no configured directory that all executors can access."""
