"""Simulate a cluster outage by injecting a failure into a chosen table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from airloom.storage.table import Table


@contextmanager
def stopped_at(table: Table) -> Iterator[None]:
    """Make writes to ``table`` fail and assert that the enclosed job raises the injected error."""
    original_write = Table._write

    def failing_write(self, *args):
        if self.path == table.path:
            raise OSError("simulated outage")
        return original_write(self, *args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="simulated outage"
    ):
        monkeypatch.setattr(Table, "_write", failing_write)
        yield
