"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping(owner: object, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch a method to raise ``InjectedFailure`` if its positional arguments satisfy ``when``."""
    original = getattr(owner, method)

    def wrapper(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise InjectedFailure
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield
