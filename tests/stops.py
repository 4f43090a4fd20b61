"""Fault injection that fails a job after its files are written but before they are committed."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillbook.sources.files import Files


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Fail commit `number` (1-based) within the block and assert that the error propagates."""
    commit_counter = itertools.count(1)
    original_rename = Files.rename

    def failing_rename(fs: Files, source: str, target: str) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped by the test")
        original_rename(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Files, "rename", failing_rename)
        yield
