"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed(uri: str) -> Iterator[pa.NativeFile]:
    """A new file that appears under its name only when it is complete.

    A task writes under a temporary name of its own attempt and renames the file at the end.  A
    repeated or speculative attempt writes the same bytes, so it does not matter which one wins.
    """
    store, path = locate(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    context = TaskContext.get()
    temporary = f"{path}.attempt-{context.taskAttemptId() if context else 0}"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    try:
        store.move(temporary, path)
    except OSError:  # some stores do not rename onto the file of another attempt
        if store.get_file_info(path).type != fs.FileType.File:
            raise
        store.delete_file(temporary)


def mapped(uri: str, kind: np.dtype | str) -> np.ndarray:
    """A flat file of numbers: memory-mapped from a mounted folder, otherwise read."""
    store, path = locate(uri)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    return np.frombuffer(source.read_buffer(), kind)
