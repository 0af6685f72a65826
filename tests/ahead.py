"""Run a test module's Spark jobs concurrently, since each small job leaves most cores idle."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def prefetch_results(
    request: pytest.FixtureRequest, make_task: Callable[[pytest.Item], Callable]
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit a task for each selected test that uses the calling module-scoped fixture."""
    dependent_tests = (
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_WORKERS)
    yield {item: pool.submit(make_task(item)) for item in dependent_tests}
    pool.shutdown(cancel_futures=True)


def runs(job: str, on: Sequence[str]) -> pytest.MarkDecorator:
    """Parametrize a test to receive the `result` of `job` for each data fixture named in `on`."""
    return pytest.mark.parametrize("job, data", [(job, data) for data in on])
