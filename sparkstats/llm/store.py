"""Files that tasks write and read themselves, in the shared store of the job."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark writes it; local files are memory-mapped."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    system, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Location and stream of a new file in ``folder``.

    Each attempt of a task has a file of its own name.  Only the rows that a successful attempt returns
    name its file, so what a lost attempt has left is never read.
    """
    location = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _located(location)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return location, system.open_output_stream(path)


def open_file(location: str) -> pa.NativeFile:
    """A file to read from any position."""
    system, path = _located(location)
    return system.open_input_file(path)
