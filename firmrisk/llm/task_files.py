"""Task-side I/O on the shared filesystem for file formats that have no Spark writer."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from firmrisk.errors import InputError
from firmrisk.sources import files


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder for tasks and return its URI. Raise `InputError` if it is not empty."""
    if files.list_names(spark, folder):
        raise InputError(f"{folder} is not empty; choose a new output folder.")
    filesystem, path = files.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return files.task_uri(spark, folder)


def write_file_atomically(
    uri: str, stem: str, suffix: str, chunks: Iterable[bytes]
) -> str:
    """Write to a temporary file, rename it on completion, and return the final file name.

    The name includes a content hash, so a retried task writes either an identical file or one with
    a different name. It never changes the contents of a file referenced by a committed manifest.
    """
    filesystem, folder = fs.FileSystem.from_uri(uri)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    content_hash = hashlib.sha256()
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
            content_hash.update(chunk)
    name = f"{stem}-{content_hash.hexdigest()[:16]}{suffix}"
    filesystem.move(temp_path, f"{folder}/{name}")
    return name


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a published file for random-access reads."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(f"{folder}/{name}")
