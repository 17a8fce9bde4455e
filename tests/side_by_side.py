"""Run parametrized test cases concurrently, since a single small query leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit `run_case(name, data)` for each selected test using the calling module-scoped fixture."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    cases = [(params["name"], params["data"]) for params in test_params]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
