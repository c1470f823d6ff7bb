"""Helpers for injecting job failures and detecting modified files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skycurves.sources.folders import Folder

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before(target: str) -> Iterator[None]:
    """Inject a failure before a move to a path containing `target`; assert the block raises it."""
    original_move_to = Folder.move_to

    def failing_move_to(folder: Folder, destination: Folder) -> None:
        if target in destination.path:
            raise InterruptedError(_FAULT_MESSAGE)
        original_move_to(folder, destination)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        patch.setattr(Folder, "move_to", failing_move_to)
        yield


@contextmanager
def tasks_failing(module: object, operator: str, condition: str) -> Iterator[None]:
    """Fail a task when an input row of `operator` matches `condition`; assert the block raises."""
    original_operator = getattr(module, operator)

    def failing_operator(df, *args, **kwargs):
        check_passed = F.assert_true(~F.expr(condition), _FAULT_MESSAGE).isNull()
        return original_operator(
            df.withColumn("ra", F.when(check_passed, F.col("ra"))), *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        patch.setattr(module, operator, failing_operator)
        yield


def get_file_mtimes(directory: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every file under a directory."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }
