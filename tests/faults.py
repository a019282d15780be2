"""Fault injection helpers for simulating job crashes and checking which files a job reads or rewrites."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from paymart.sources.warehouse import Table, Warehouse


class Stopped(Exception):
    """Raised by a test to simulate a job crash."""


@contextmanager
def stopping_at(
    owner: object, method: str, *, after: bool = False, only_with: object = None
):
    """Raise `Stopped` before or after the method runs. If `only_with` is set, only calls with that argument fail."""
    original = getattr(owner, method)

    def is_target_arg(arg: object) -> bool:
        return isinstance(arg, type(only_with)) and arg == only_with

    def inject_failure(*args, **kwargs):
        if only_with is not None and not any(map(is_target_arg, args)):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(owner, method, inject_failure):
        yield


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    """Return the table's current Parquet data files."""
    return set(
        Path(warehouse.location(table).removeprefix("file:")).glob("**/part-*.parquet")
    )


@contextmanager
def unreadable(paths: set[Path]):
    """Temporarily overwrite the files with zeros so that any job that reads one fails."""
    contents = {path: path.read_bytes() for path in paths}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.exists(), f"{path} was rewritten"
        path.write_bytes(content)
