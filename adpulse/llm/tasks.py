"""Caches that outlive a task."""

from __future__ import annotations

import sys
import types


def worker_cache(name: str, limit: int = 400_000) -> dict:
    """A dictionary that the tasks of one Python worker process share, emptied once it holds `limit` entries.

    Only for what is costly to work out again and the same in every task, such as
    the tokens of a word.
    """
    holder = sys.modules.setdefault("_worker_caches", types.ModuleType("_worker_caches"))
    cache = holder.__dict__.setdefault(name, {})
    if len(cache) > limit:
        cache.clear()
    return cache
