"""Helpers for injecting job failures and inspecting the files left on disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from solerow.sources.folders import Folder


@contextmanager
def stopped_before_publishing(path_end: str = "") -> Iterator[None]:
    """Inject and expect a failure after output is written but before it is moved into place."""
    original_move_to = Folder.move_to

    def failing_move_to(folder: Folder, destination: Folder) -> None:
        if destination.path.endswith(path_end):
            raise OSError("stopped for the test")
        original_move_to(folder, destination)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", failing_move_to)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def get_file_stats(folder: Path | Folder) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under ``folder``, keyed by path."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}
