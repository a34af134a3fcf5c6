"""Memory that Python workers give back.

Spark keeps its Python workers for the next job, and their allocators keep what the last
one used. A worker that has held a few large blocks would so take hundreds of megabytes
from the executor while it waits, and while stages run that need no Python at all.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

from factorpanel.llm.textcodes import forget_powers


def release_memory() -> None:
    """Returns freed memory of Arrow and of the C library to the machine."""
    forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def released(stage: Callable) -> Callable:
    """``stage``, a function from Arrow batches to Arrow batches, that returns its memory when it ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from stage(batches)
        finally:
            release_memory()
    return run
