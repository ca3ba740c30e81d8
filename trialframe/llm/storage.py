"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from trialframe.session import storage_root


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder name of its own under the shared folder."""
    root = storage_root(spark)
    return f"{root if '://' in root or root.startswith('/') else root.replace('file:', '')}/{kind}-{uuid.uuid4().hex}"


def write_file(folder: str, name: str, parts: list[bytes]) -> str:
    """Write a file and return its URI. Each attempt of a task gets a name of its own, so a repeated task harms nothing."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    unique = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{path}/{unique}") as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{unique}"


def read_file(uri: str) -> bytes:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as source:
        return source.read()
