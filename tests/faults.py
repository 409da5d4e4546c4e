"""Fault injection helpers that simulate a job crashing at a chosen point."""

import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from reelmart.filesystem import FileSystem


class SimulatedCrash(BaseException):
    """An injected crash. Extends BaseException to bypass cleanup in `except Exception` handlers."""


@contextmanager
def crash_at_move(
    number: int, error: type[BaseException] = SimulatedCrash, flat: bool = False
) -> Iterator[None]:
    """Raise `error` instead of performing move `number` (zero-based). Every durable step is a move.

    With `flat`, simulate an object store: directories cannot be moved, and a move is a copy
    followed by a delete. The crash then occurs between the copy and the delete.
    """
    original_move = FileSystem.move
    completed_moves = []

    def move_or_crash(self, source: str, target: str) -> None:
        if flat:
            source_path, target_path = (
                Path(path.removeprefix("file:")) for path in (source, target)
            )
            assert not target_path.exists()
            target_path.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(source_path, target_path)
        if len(completed_moves) == number:
            raise error()
        completed_moves.append(source)
        source_path.unlink() if flat else original_move(self, source, target)

    with patch.object(FileSystem, "move", move_or_crash):
        yield


@contextmanager
def crash_after_publishing(
    error: type[BaseException] = SimulatedCrash,
) -> Iterator[None]:
    """Raise `error` immediately after the first table commit."""
    original_create_text = FileSystem.create_text

    def create_then_crash(self, path: str, text: str) -> None:
        original_create_text(self, path, text)
        raise error()

    with patch.object(FileSystem, "create_text", create_then_crash):
        yield


def crash_at_each_step(
    prepare_job: Callable[[int], Callable[[], object]], flat: bool = False
) -> Iterator[int]:
    """Set up and run a job repeatedly, crashing one step later each time, until it completes.

    `prepare_job(n)` sets up attempt n and returns the job. Yields n after each crash.
    """
    for step in range(100):
        job = prepare_job(step)
        try:
            with crash_at_move(step, flat=flat):
                job()
        except SimulatedCrash:
            yield step
        else:
            assert step, "the job changed nothing"
            return


def data_files(path: str) -> set[Path]:
    return set(Path(path.removeprefix("file:")).rglob("*.parquet"))
