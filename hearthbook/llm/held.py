"""One large model a worker process.

Spark reuses Python workers for the tasks of different operators.  What one of them keeps
between its tasks would stay in memory while the next one runs, so all share one place.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key`` the last time, if no other key was asked for since."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
