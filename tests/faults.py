"""Fault injection helpers for simulating job crashes and corrupting files that a job must not read."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path


class SimulatedCrash(Exception):
    pass


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite ``files`` with zeros so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
