"""Memory cleanup for Python workers, which Spark reuses and which count against executor memory."""

from collections.abc import Callable

import pyarrow as pa


def release_freed_memory() -> None:
    """Release freed memory to the operating system.

    The Arrow allocator and the C allocator used by NumPy each retain freed memory for reuse.
    Without this call, a worker's footprint would stay at the sum of their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_and_release_memory(func: Callable[..., pa.Table], *args: object) -> pa.Table:
    """Call `func`, release the memory used by its temporary arrays, and return its result."""
    result = func(*args)
    release_freed_memory()
    return result
