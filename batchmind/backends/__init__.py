"""Pluggable model backends.

A backend is described on the driver by a small picklable spec whose
``create()`` builds the real client on an executor. Specs are hashable, so a
Python worker keeps one instance per spec and reuses it across tasks: models
and clients are loaded once per worker, not once per row or batch.
"""

from __future__ import annotations

import threading

_CACHE: dict = {}
_LOCK = threading.Lock()


def cached(spec):
    """The worker's instance for ``spec``, built on first use."""
    with _LOCK:
        inst = _CACHE.get(spec)
        if inst is None:
            inst = spec.create()
            _CACHE[spec] = inst
        return inst
