"""Library exceptions. ``code`` is the error code recorded in the error log."""


class LoadbayError(Exception):
    """Base class for all errors explicitly raised by the library."""

    code = -20000
    reason = "error"


class MissingColumnError(LoadbayError):
    """A table is missing a required column."""

    code = -20986
    reason = "missing_column"


class MissingTableError(LoadbayError):
    """No table exists at the given location."""

    code = -20987
    reason = "missing_table"


class MissingSourceError(MissingTableError):
    """The source of a load does not exist or cannot be read."""

    reason = "missing_source"


class LinkConnectionError(LoadbayError):
    """A database link is defined, but connecting with its settings failed."""

    code = -20988
    reason = "unreachable_link"


class UnknownLinkError(LoadbayError):
    """No connection settings are configured for a database link."""

    code = -20989
    reason = "unknown_link"


class InvalidArgumentError(LoadbayError, ValueError):
    """A job received an invalid argument."""

    code = -20990
    reason = "invalid_argument"


class InvalidPurgeRuleError(InvalidArgumentError):
    """A purge rule cannot be applied to its target."""

    reason = "unusable_rule"


class ConcurrentModificationError(LoadbayError):
    """A write would have overwritten a concurrent writer's changes to the table."""

    code = -20991
    reason = "concurrent_change"


class LoadNotLoggedError(LoadbayError):
    """A load was committed but not recorded in the run log. It must not be retried."""

    code = -20992
    reason = "loaded_but_not_logged"


class ValueConversionError(LoadbayError):
    """A value does not fit the type or the declared length of its target column."""

    code = -20996
    reason = "bad_value"
