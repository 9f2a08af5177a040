"""SparkSession setup and configuration helpers for the planning jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # The data is skewed toward a few pillars and customers. Let AQE split skewed join partitions,
    # even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHARED_SETTINGS_LOCK = threading.Lock()
_ref_counts: Counter[tuple] = Counter()
_restore_stacks: dict[tuple, ExitStack] = {}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("planwright").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads and return their results. Wait for all before raising."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shared_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting for concurrent blocks, restoring it when the last one exits."""
    key = (spark, name, value)
    with _SHARED_SETTINGS_LOCK:
        if not _ref_counts[key]:
            _restore_stacks[key] = ExitStack()
            _restore_stacks[key].enter_context(session_settings(spark, {name: value}))
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _SHARED_SETTINGS_LOCK:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                _restore_stacks.pop(key).close()
