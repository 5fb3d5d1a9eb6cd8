"""Exceptions raised by the library."""


class MigrationError(Exception):
    """Raised when a migration cannot continue without putting data at risk."""


class VerificationError(MigrationError):
    """Raised when a target does not match its source."""
