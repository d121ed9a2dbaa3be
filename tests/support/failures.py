"""Fault injection for simulating a node failure at a chosen point in a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(
    target: object,
    method_name: str,
    fail_on_call: int = 1,
    max_failures: int | None = None,
) -> Iterator[None]:
    """Temporarily patch a method to raise from call ``fail_on_call`` (1-based) onward, up to ``max_failures`` times if set."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        call_number = next(call_counter)
        if call_number >= fail_on_call and (
            max_failures is None or call_number < fail_on_call + max_failures
        ):
            raise SimulatedJobFailure(f"{method_name} was stopped")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, inject_failure)
        yield
