"""Python workers that give memory back when a task ends.

Spark keeps workers for later tasks, and an executor can have more of them than cores. What
a finished task has freed stays with its worker's allocators, so the memory of all stages so
far adds up beside the executor's heap unless it is returned.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa


def return_free_memory() -> None:
    """Return what is free in this process to the system, as far as its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def returns_memory(run: Callable[[Iterator[Any]], Iterator[Any]]) -> Callable[[Iterator[Any]], Iterator[Any]]:
    """``run``, a function from a task's batches to its results, with free memory returned after the last one."""

    @wraps(run)
    def whole_task(batches: Iterator[Any]) -> Iterator[Any]:
        yield from run(batches)
        return_free_memory()

    return whole_task
