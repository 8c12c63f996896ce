"""Test helpers for injecting failures and tracking file writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq


class Interrupted(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at(
    owner: type, method: str, first_argument: str | None = None, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``Interrupted`` before it runs, or afterwards if ``after`` is true.

    If ``first_argument`` is given, only calls with that first argument fail.
    """
    original = getattr(owner, method)

    def inject_failure(self, *args):
        if first_argument is not None and args[0] != first_argument:
            return original(self, *args)
        if after:
            original(self, *args)
        raise Interrupted

    with mock.patch.object(owner, method, inject_failure):
        yield


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``, which must contain at least one file."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"No files in {folder}"
    return mtimes


def count_rows_written(folder: str, since: dict[Path, int] | None = None) -> int:
    """Count rows in Parquet files under ``folder`` added or modified since a ``get_file_mtimes`` snapshot."""
    changed_files = get_file_mtimes(folder).items() - (since or {}).items()
    return sum(
        pq.read_metadata(path).num_rows
        for path, _ in changed_files
        if path.suffix == ".parquet"
    )


def corrupt_files(folder: str, pattern: str) -> None:
    """Overwrite the matching files with invalid data so that any job that reads them fails."""
    files = list(Path(folder).glob(pattern))
    assert files, f"Nothing matches {pattern} in {folder}"
    for file in files:
        file.write_bytes(b"spoilt for the test")
