"""What a Python worker remembers: a bounded cache, and one large object between tasks."""

from __future__ import annotations

from collections.abc import Callable

LONGEST_KEY = 64


class Recent(dict):
    """Maps keys to ``make(key)`` and keeps those used of late.

    When ``most`` keys are held they become the older generation, and the
    generation before them is forgotten.  Keys over 64 characters aren't kept.
    """

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.make(key)
            if len(key) > LONGEST_KEY:
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


_kept: dict = {}


def keep_in_worker(kind: type, source: bytes, make: Callable):
    """The object that ``make`` gives, kept for this worker's later tasks in place of any other."""
    if (kind, source) not in _kept:
        _kept.clear()
        _kept[kind, source] = make()
    return _kept[kind, source]


def free_worker() -> None:
    """Forget the kept object, before work that needs the memory."""
    _kept.clear()
