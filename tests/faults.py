"""Fault injection that crashes a job at commit boundaries, where failures are most damaging."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tillvine.sources import storage


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at_commit(
    folder: str, after: bool = False, skip: int = 0
) -> Iterator[None]:
    """Inject and expect a crash just before, or ``after``, a commit whose path contains ``folder``.

    The first ``skip`` matching commits succeed.
    """
    create_marker = storage.create_marker
    matched_paths = []

    def create_marker_with_crash(spark, path):
        if folder in path:
            matched_paths.append(path)
        should_crash = folder in path and len(matched_paths) > skip
        if after or not should_crash:
            create_marker(spark, path)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with (
        patch.object(storage, "create_marker", create_marker_with_crash),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield
