"""Inject a failure at a specific table write to simulate an application crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from taktline.sources.stored import StoredTable


@contextmanager
def stopping_at(table_name: str, once_written: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before ``table_name`` is written, or just after if ``once_written`` is set."""
    original_write = StoredTable._write

    def failing_write(table, *args):
        should_fail = table.path.endswith(f"/{table_name}")
        if once_written or not should_fail:
            original_write(table, *args)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "_write", failing_write)
        yield
