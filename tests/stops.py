"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from specworth.sources.files import Files

_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(target_part: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure before (or ``after``) publishing a path containing ``target_part``."""
    original_publish = Files.publish

    def publish_with_failure(
        fs: Files, staging_path: str, target: str, replace: bool = False
    ) -> None:
        if after or target_part not in target:
            original_publish(fs, staging_path, target, replace)
        if target_part in target:
            raise InterruptedError(_FAILURE_MESSAGE)

    with patch.object(Files, "publish", publish_with_failure), pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        yield
