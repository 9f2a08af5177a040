"""Limit the memory of Python workers, which Spark reuses across stages outside the executor heap.

Arrow and NumPy use separate allocators that each retain freed memory. Without an explicit release,
a worker grows to the sum of their peaks and stays that size, even in stages that run no Python.
"""

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa


def release_freed_memory() -> None:
    """Release unused Arrow memory to the OS, and NumPy memory too if the C library supports it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def with_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``func`` to release memory after each call. Only worthwhile for MB-scale groups."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        release_freed_memory()
        return result

    return wrapper
