"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from sitebook.sources.files import Folder


@contextmanager
def stopped_at(folder_suffix: str, after_marker: bool = False) -> Iterator[None]:
    """Inject a failure once data is written to the folder whose path ends with `folder_suffix`.

    The failure occurs just before the commit marker is written, or just after it if `after_marker`
    is set. The wrapped block is expected to raise it.
    """
    original_write_json = Folder.write_json

    def failing_write_json(folder: Folder, name: str, content) -> None:
        should_fail = folder.path.endswith(folder_suffix)
        if after_marker or not should_fail:
            original_write_json(folder, name, content)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Folder, "write_json", failing_write_json)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
