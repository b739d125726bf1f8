"""User-actionable errors, as opposed to internal failures."""


class MissingInputError(LookupError):
    """Raised when a job's required input is missing."""
