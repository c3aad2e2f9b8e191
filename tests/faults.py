"""Fault injection helpers that fail a job just before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from bankmart.sources import files

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def _fail_at_commit(after: int, commit_lands: bool) -> Iterator[None]:
    commit_counter = count()
    original_create_json = files.create_json

    def create_json_or_fail(*args: object) -> None:
        should_fail = next(commit_counter) == after
        if commit_lands or not should_fail:
            original_create_json(*args)
        if should_fail:
            raise InterruptedError(_FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        patch.setattr(files, "create_json", create_json_or_fail)
        yield


def fail_before_commit(after: int = 0):
    """Allow ``after`` commits, then fail with the next data written but not committed."""
    return _fail_at_commit(after, commit_lands=False)


def fail_after_commit(after: int = 0):
    """Allow ``after`` commits, then fail with the next commit persisted but not acknowledged."""
    return _fail_at_commit(after, commit_lands=True)
