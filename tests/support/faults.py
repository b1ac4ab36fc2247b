"""Fault injection for simulating job failures at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillsight.sources.published import PublishedTables


@contextmanager
def stopped_at_commit(version: int, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after `version` is committed, and assert the job raises."""
    original_commit = PublishedTables.commit

    def failing_commit(tables: PublishedTables) -> PublishedTables:
        if tables.version + 1 != version:
            return original_commit(tables)
        if just_after:
            original_commit(tables)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(PublishedTables, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
