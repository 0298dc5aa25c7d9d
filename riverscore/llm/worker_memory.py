"""What a Python worker keeps in memory from one task to the next.

Workers serve all stages of a session. A stage gains much from what its earlier
tasks learned, and nothing from what other stages did, so only one thing is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

_kept: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], T]) -> T:
    """What this worker keeps under ``name``, made if need be; all else is let go."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def forget() -> None:
    """Let go of what is kept, before work that has no use for it."""
    _kept.clear()
