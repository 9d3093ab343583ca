"""Fault injection helpers that fail a job immediately before or after it commits its tables."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import pytest

from ratewright.sources.folders import HadoopFolder


def fail_before_commit(label: str = "") -> AbstractContextManager:
    """Inject and expect a failure after the tables are written but before the commit marker matching ``label``."""
    return _inject_commit_failure(label, with_receipt=False)


def fail_after_commit(label: str = "") -> AbstractContextManager:
    """Inject and expect a failure immediately after a commit matching ``label`` completes."""
    return _inject_commit_failure(label, with_receipt=True)


@contextmanager
def _inject_commit_failure(label: str, with_receipt: bool) -> Iterator[None]:
    original_write_text = HadoopFolder.write_text

    def failing_write_text(folder: HadoopFolder, name: str, text: str) -> None:
        if with_receipt or label not in name:
            original_write_text(folder, name, text)
        if label in name:
            raise OSError("stopped by the test")

    with mock.patch.object(HadoopFolder, "write_text", failing_write_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
