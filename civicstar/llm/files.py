"""Binary files in the shared folder, written and read by tasks.

A task writes under a name of its own and reports it in its output. Only names that
reach the resulting table count, so a repeated or lost task leaves no half-read file.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def new_file(folder: str, suffix: str) -> str:
    """A fresh file name in ``folder`` (a path or URI), which is created if needed."""
    system, place = _locate(folder)
    system.create_dir(place, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def write_to(path: str):
    """An output stream for a new file."""
    system, place = _locate(path)
    return system.open_output_stream(place, compression=None)


def read_from(path: str):
    """A file open for reading at any position."""
    system, place = _locate(path)
    return system.open_input_file(place)
