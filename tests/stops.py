"""Inject a job failure after a version's data files are written but before its commit marker."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillworks.storage import folders


@contextmanager
def stop_before_committing(table: str, version: int) -> Iterator[None]:
    original_publish = folders.publish_text

    def publish_or_fail(spark, path, text):
        if f"/{table}/version={version}/" in path:
            raise OSError("stopped for the test")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(folders, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
