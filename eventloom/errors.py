"""Exception types that callers can catch individually."""


class EventloomError(Exception):
    """Base class for all errors raised by this package."""


class SchemaError(EventloomError):
    """A column is missing, reserved, ambiguous or of an unsupported type."""


class InputError(EventloomError):
    """An input is invalid or corrupt, and the job is not configured to tolerate it."""


class UnknownSampleSet(InputError):
    """The requested sample set is not listed in any manifest."""


class StoreError(EventloomError):
    """A store is absent, was changed by another writer, or did not confirm a write."""


class TooLargeError(EventloomError):
    """A table that must fit in a single process exceeds its size limit."""
