"""Fault injection that fails a job right after a write is committed, before any later step runs."""

from collections import Counter


class SimulatedFailure(Exception):
    pass


class FailOncePerTable:
    """A lake ``on_write`` callback that raises once per table, after that table's ``nth`` write."""

    def __init__(self, nth: int = 1):
        self.nth = nth
        self.writes = Counter()

    def __call__(self, table: str) -> None:
        self.writes[table] += 1
        if self.writes[table] == self.nth:
            raise SimulatedFailure(f"stopped after writing {table}")
