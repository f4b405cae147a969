"""Memory that Python workers give back when a task ends.

Spark keeps its Python workers for later tasks, and the allocators under numpy and Arrow keep
what those tasks have freed. Without a release, a worker holds the most that any of its tasks ever
needed, beside whatever the executor needs next.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

from paddock.llm import arrays


def release_memory() -> None:
    """Drops tables made for very long texts and returns freed memory to the system, where the allocators can."""
    arrays.forget_long_tables()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def frugal(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The function over batches, followed by a release of what it has freed."""
    def run(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            release_memory()

    return run
