"""Fault injection for simulating a process crash at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(RuntimeError):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_once(owner: object, name: str) -> Iterator[None]:
    """Patch `owner.name` so that its first call within the context raises `InjectedFailure`."""
    with pytest.MonkeyPatch.context() as patch:

        def fail_once(*_args: object, **_kwargs: object) -> None:
            patch.undo()
            raise InjectedFailure(name)

        patch.setattr(owner, name, fail_once)
        yield
