"""Fault injection helpers that crash jobs after rows are written but before they are published."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from planwright.sources.stored import StoredTable

STOP_MESSAGE = "stopped by the test"


class SimulatedKill(BaseException):
    """Simulates a killed process by bypassing the job's own error handling."""


@contextmanager
def stopping_below(folder) -> Iterator[None]:
    """Crash a job once before each of its commits to the tables under ``folder``."""
    original_publish = StoredTable._publish
    seen_commits = set()

    def fail_first_attempt(table, folders, batch):
        commit_key = (table.location.path, batch or min(table.version, 2))
        if (
            table.location.path.startswith(str(folder))
            and commit_key not in seen_commits
        ):
            seen_commits.add(commit_key)
            # Only a regular Exception propagates from a streaming micro-batch to the caller.
            is_streaming = (table.location / "../checkpoints").exists()
            raise (
                RuntimeError(STOP_MESSAGE)
                if is_streaming
                else SimulatedKill(STOP_MESSAGE)
            )
        original_publish(table, folders, batch)

    with patch.object(StoredTable, "_publish", fail_first_attempt):
        yield


def restart_until_done(job: Callable[[], object]) -> int:
    """Rerun ``job`` after each injected crash until it succeeds, and return the crash count."""
    crash_count = 0
    while True:
        try:
            job()
            return crash_count
        except BaseException as error:
            if STOP_MESSAGE not in str(error):
                raise
            crash_count += 1
