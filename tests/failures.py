"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from farehouse.sources.filesystem import FileSystem


@contextmanager
def stopped_at_write(write_number: int, *, finished: bool = False) -> Iterator[None]:
    """Inject a failure at the given write (1-based) and assert that the block raises it.

    The failure occurs after the data files are written: before the completion marker is
    created, or after it if `finished` is true.
    """
    write_counter = count(1)
    original_create_text = FileSystem.create_text

    def failing_create_text(fs: FileSystem, path: str, text: str) -> None:
        should_fail = next(write_counter) == write_number
        if finished or not should_fail:
            original_create_text(fs, path, text)
        if should_fail:
            raise OSError("stopped for the test")

    with patch.object(FileSystem, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def stopped_at_rename(rename_number: int) -> Iterator[None]:
    """Inject a failure just before the given rename (1-based) and assert that the block raises it."""
    rename_counter = count(1)
    original_move = FileSystem.move

    def failing_move(fs: FileSystem, source: str, target: str) -> None:
        if next(rename_counter) == rename_number:
            raise OSError("stopped for the test")
        original_move(fs, source, target)

    with patch.object(FileSystem, "move", failing_move), pytest.raises(
        OSError, match="stopped for the test"
    ):
        yield


@contextmanager
def in_another_run() -> Iterator[None]:
    """Patch the run ID to simulate writes from a different process."""
    with patch("farehouse.sources.outputs.THIS_RUN", "other"), patch(
        "farehouse.sources.stored.THIS_RUN", "other"
    ):
        yield
