"""Reduce per-task Python worker overhead for jobs that run hundreds of short tasks."""

import gc
import sys
from functools import cache


def freeze_imports() -> None:
    """Exempt a worker's imported modules from garbage collection. Call this before reading rows.

    Spark runs a full collection after every task, and traversing NumPy, pandas and Arrow can take
    longer than the task itself. Objects created after this call are collected as usual.
    """
    _freeze_once(len(sys.modules))


@cache
def _freeze_once(n_modules: int) -> None:
    gc.collect()
    gc.freeze()
