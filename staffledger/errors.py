"""Exceptions raised by staffledger jobs."""


class StaffLedgerError(Exception):
    """Base class for all staffledger exceptions."""


class SchemaMismatchError(StaffLedgerError):
    """A column declared in a table's schema is missing or has a different type."""


class ValidationError(StaffLedgerError):
    """A job's arguments or results violate a table's constraints, so nothing was committed."""


class UnknownTableError(StaffLedgerError):
    """The requested table was not found in the warehouse or input directory."""


class CommitConflictError(StaffLedgerError):
    """A concurrent writer committed first. The job committed nothing and can be retried."""
