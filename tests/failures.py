"""Fault injection to simulate an application crash at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch `owner.name` to raise an error, and assert that the block fails with it.

    If `when` is given, only calls whose positional arguments satisfy it fail.
    """
    original = getattr(owner, name)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if when is None or when(*args):
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield
