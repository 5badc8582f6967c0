"""Executor-side streaming I/O for individual files that Spark's readers cannot handle."""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_file(location: str) -> BinaryIO:
    """Open a seekable input file from a Spark-style path or URI."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Yield a stream to a temporary file that is renamed to ``name`` on success.

    Each attempt uses its own hidden temporary file, so failed or duplicate task attempts are safe.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path, recursive=True)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
