"""Exceptions for expected job failures."""


class TillhouseError(Exception):
    """Base class for errors raised by this library."""


class MissingTableError(TillhouseError):
    """A required table does not exist."""


class IntegrityError(TillhouseError):
    """New rows violated a table constraint and were not published."""


class StageError(TillhouseError):
    """A stage of a restartable job failed. Previously completed stages are preserved."""
