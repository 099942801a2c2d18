"""What Python workers keep from task to task: bounded memos, and the tables of one operator."""

from __future__ import annotations

import gc
from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, kept for as long as it is in recent use.

    At most twice ``limit`` entries are held: when one generation is full, the
    one before it is dropped.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


_tables: dict = {}


def worker_tables(make: Callable, *args):
    """``make(*args)``, kept in this Python worker until other tables are asked for.

    Spark hands the same workers to job after job, so each operator's tables
    and memos take the place of those before.
    """
    key = make, args
    if key not in _tables:
        release_tables()
        _tables[key] = make(*args)
    return _tables[key]


def release_tables() -> None:
    """Free what ``worker_tables`` holds, before work that needs the memory itself."""
    if _tables:
        _tables.clear()
        gc.collect()  # memos and their functions refer to each other
