"""Fault injection helpers for simulating a crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from orderloom.sources.filesystem import Store


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def dying_at_move(is_fatal: Callable[[str, str], bool]) -> Iterator[None]:
    """Simulate a crash at the first rename matching ``is_fatal``. Later renames also fail, and cleanup is skipped."""
    original_move = Store.move
    original_discard = Store.discard
    failed_moves = []

    def failing_move(store: Store, source: str, target: str) -> None:
        if failed_moves or is_fatal(source, target):
            failed_moves.append(source)
            raise Stopped
        original_move(store, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "move", failing_move)
        patch.setattr(
            Store,
            "discard",
            lambda store, path: None if failed_moves else original_discard(store, path),
        )
        yield
