"""Exceptions raised when a job's input fails validation."""


class InputValidationError(ValueError):
    """The input is invalid and cannot be published. The message describes the cause."""


class MissingInputError(InputValidationError):
    """An input path does not exist."""


class MissingColumnError(InputValidationError):
    """A table or file is missing a required column."""


class SparseFieldError(InputValidationError):
    """A required scraped field is empty in almost all records."""


class InvalidValueError(InputValidationError):
    """A value cannot be cast to its column's data type."""


class SchemaMismatchError(InputValidationError):
    """Incoming rows do not match the target table's schema."""
