"""Memory of Python workers, which stay alive between tasks."""

from __future__ import annotations

import ctypes
from functools import lru_cache

import pyarrow as pa


@lru_cache(maxsize=1)
def _trim():
    """The C library's ``malloc_trim``, where it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def return_freed_memory() -> None:
    """Give freed memory back to the system.

    An executor keeps idle workers for the next tasks.  What one of them holds without using
    it is missing to the others, so workers call this after every batch of texts.
    """
    pa.default_memory_pool().release_unused()
    _trim()(0)
