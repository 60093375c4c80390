"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def task_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for tasks to open with `pyarrow.fs`, mapping Hadoop's s3a scheme to s3."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        r"\As3a:", "s3:", filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden entry names in a folder, or return an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    ]
    return [name for name in names if not name.startswith(".")]


def parquet_row_counts(
    spark: SparkSession, folder: str, max_files: int
) -> list[int] | None:
    """Read each Parquet file's row count from its footer. Return None if the folder has more than `max_files` files."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    parquet = spark._jvm.org.apache.parquet.hadoop
    conf = filesystem.getConf()
    statuses = filesystem.listStatus(
        hadoop_path, parquet.util.HiddenFileFilter.INSTANCE
    )
    if len(statuses) > max_files:
        return None
    open_reader = parquet.ParquetFileReader.open
    to_input_file = parquet.util.HadoopInputFile.fromStatus
    counts = []
    for status in statuses:
        with closing(open_reader(to_input_file(status, conf))) as reader:
            counts.append(reader.getRecordCount())
    return counts


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a temporary file and rename it to `path`, so readers never see a partial file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}.")
