"""Fault injection for simulating a job failure between two writes."""

from contextlib import contextmanager

import pytest

from boxmine.files import Folder


@contextmanager
def fail_before_commit(number):
    """Inject a failure just before the ``number``-th commit to any table and expect the block to raise."""
    original_touch, attempts = Folder.touch, []

    def touch_or_fail(folder, name):
        attempts.append(name)
        if len(attempts) == number:
            raise RuntimeError("stopped on purpose")
        original_touch(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "touch", touch_or_fail)
        yield
