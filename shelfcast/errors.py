"""Exceptions for job failures that the user can fix."""


class ShelfcastError(Exception):
    """A job cannot continue with the given inputs or settings."""


class MissingInputError(ShelfcastError):
    """Required tables or columns are missing."""


class InvalidInputError(ShelfcastError):
    """An input exists but cannot be read in the expected format."""


class NotEnoughHistoryError(ShelfcastError):
    """Sales history is too short to train a model on."""
