"""Exception types that callers can catch individually."""


class TablewardenError(Exception):
    """Base class for all data errors raised by this library."""


class MissingTableError(TablewardenError):
    """The requested table does not exist in the store."""


class ConstraintViolationError(TablewardenError):
    """Rows violate a declared constraint, and the caller chose to fail rather than quarantine."""


class IncompleteBackupError(TablewardenError):
    """A backup was never marked complete, or its row counts differ from the recorded ones."""


class VerificationError(TablewardenError):
    """Data failed verification, for example because a copy does not match its source."""
