"""Fault injection helpers that crash a job at commit boundaries."""

from contextlib import AbstractContextManager
from itertools import count
from unittest import mock

from asterism.sources import folders


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_at_commit(commit: int, after_marker: bool = False) -> AbstractContextManager:
    """Crash at the given commit (1-based), just before or after its marker is written."""
    create_marker = folders.create_marker
    call_counter = count(1)

    def create_marker_with_crash(*args) -> None:
        should_crash = next(call_counter) == commit
        if after_marker or not should_crash:
            create_marker(*args)
        if should_crash:
            raise SimulatedCrash

    return mock.patch.object(folders, "create_marker", create_marker_with_crash)
