"""Run test cases concurrently. Jobs on small tables are dominated by query planning, which uses only one core."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[..., object]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Intended as the body of a module-scoped fixture. Yields the futures keyed by parameter tuple.
    """
    cases = {
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_case, *case) for case in sorted(cases)}
        pool.shutdown(cancel_futures=True)
