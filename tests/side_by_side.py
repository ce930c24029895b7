"""Run a parametrised test's queries concurrently, since a single small query leaves cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected(
    request: pytest.FixtureRequest, run_query: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_query`` with the ``name`` of each selected test that uses the requesting fixture.

    Return completed futures keyed by name, so each test can retrieve its own result or exception.
    """
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}
