"""Run a module's test cases concurrently. Sequential jobs on tiny tables leave Spark underutilized."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

THREADS = 6


@contextmanager
def started_together(request, check: Callable) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with each selected test case's parameters and yield the futures keyed by node ID."""
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {
            case.nodeid: pool.submit(check, **case.callspec.params) for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)
