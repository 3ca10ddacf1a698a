"""A per-worker memory of what a slow function said about each word."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

CACHED_LENGTH = 64  # longer words hardly repeat and are not kept


class WordCache(dict):
    """``compute(word)`` by word: shared entries first, then what this worker met.

    When the worker's own part reaches ``room`` entries it starts afresh, so
    memory stays bounded; what is cached never changes a result.
    """

    def __init__(self, compute: Callable[[str], Any], shared: Mapping[str, Any] | None = None, room: int = 800_000):
        super().__init__(shared or {})
        self.compute, self.shared, self.room = compute, shared or {}, room

    def __missing__(self, word: str) -> Any:
        value = self.compute(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= len(self.shared) + self.room:
                self.clear()
                self.update(self.shared)
            self[word] = value
        return value
