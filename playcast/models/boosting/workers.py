"""Tune Python workers for hundreds of short tasks that allocate many temporary arrays."""

import gc
from functools import cache

import numpy as np

REUSED_BYTES = 16 << 20


@cache
def prepare_worker() -> None:
    # PySpark runs garbage collection after every task. Freeze the objects of loaded libraries,
    # since scanning them takes longer than the pass itself.
    gc.freeze()
    # glibc retains free memory only up to twice the largest allocation it has freed. Raise that
    # threshold so temporary arrays aren't repeatedly returned to the OS and page-faulted back in.
    np.empty(REUSED_BYTES, np.uint8)
