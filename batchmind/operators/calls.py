"""Calling a remote service for the rows of one Arrow batch.

Requests go out in waves of at most ``concurrency`` at once from a small
thread pool, so a task keeps a bounded number of requests in flight and the
cluster-wide total is running tasks times ``concurrency``. Results keep the
input order, and every item is sent, whatever became of those before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

# Requests in flight per task.
DEFAULT_CONCURRENCY = 4


def call_in_waves(items: Sequence, fn: Callable, concurrency: int = DEFAULT_CONCURRENCY) -> list:
    """``fn`` applied to every item, in order."""
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return [result for i in range(0, len(items), concurrency) for result in pool.map(fn, items[i:i + concurrency])]
