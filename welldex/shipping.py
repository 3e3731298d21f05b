"""Ship executor-side code with the job.

Functions that run inside tasks (document decoders and file writers) live in a
few small modules.  Registering those modules for by-value pickling sends their
code with each task, so executors need not have this package installed.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle

_MEMORY = "welldex_worker_memory"


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def kept_in_worker(name: str, key: Any, make: Callable[[], Any]) -> Any:
    """``make()``, kept for later tasks of the same Python worker that ask with the same ``key``.

    Code shipped by value gets new module globals with every task, so the value hangs on
    a module of its own.  There is one value for each ``name``; another key replaces it.
    """
    memory = vars(sys.modules.setdefault(_MEMORY, types.ModuleType(_MEMORY)))
    if name not in memory or memory[name][0] != key:
        memory[name] = (key, make())
    return memory[name][1]


ship_by_value(__name__)
