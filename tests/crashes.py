"""Inject failures right after a table write, where a non-idempotent retry could corrupt data."""

from collections.abc import Callable

import pytest

from runlens.sources.folders import Folder

_CRASH_MESSAGE = "crash made up for the test"


def run_with_injected_crashes(
    job: Callable[[], object], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Crash the job after its first write to each table and retry it until it succeeds."""
    original_rename = Folder.rename
    crashed_paths = set()

    def rename_and_crash(folder: Folder, name: str, new_name: str) -> None:
        original_rename(folder, name, new_name)
        if folder.path not in crashed_paths:
            crashed_paths.add(folder.path)
            raise OSError(_CRASH_MESSAGE)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", rename_and_crash)
        while True:
            try:
                job()
                break
            except Exception as error:
                if _CRASH_MESSAGE not in str(error):
                    raise
    assert crashed_paths
