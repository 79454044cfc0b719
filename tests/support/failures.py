"""Simulate a job crash after its data is written, just before or after the commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tellermart.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


@contextmanager
def stop_at_commit(
    location: str, number: int, committed: bool = False
) -> Iterator[None]:
    """Inject a crash at the given store commit and assert that the block raises it.

    The crash occurs just after the commit file is written if ``committed``, otherwise just before.
    """
    original_create_text = Folder.create_text

    def create_text_with_crash(folder: Folder, name: str, text: str) -> None:
        is_target_commit = folder.path(name) == f"{location}/_commits/{number:08d}.json"
        if committed or not is_target_commit:
            original_create_text(folder, name, text)
        if is_target_commit:
            raise SimulatedCrash("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "create_text", create_text_with_crash)
        yield
