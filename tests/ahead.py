"""Run independent checks concurrently, since Spark leaves most cores idle on small inputs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 4


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for the ``name`` parameter of each selected test using the calling fixture.

    Intended as a fixture body. Yields the futures, keyed by name.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)
