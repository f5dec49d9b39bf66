"""Words that a Python worker remembers between tasks.

Spark reuses its Python workers, so what one operator remembers would stay in
memory while the next one runs.  A worker therefore holds one store at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

Store = TypeVar("Store")

_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], Store]) -> Store:
    """What ``make`` returned for ``key``; anything kept for another key is let go first."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Let go of the worker's store."""
    _held.clear()
