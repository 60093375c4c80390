"""Spark session setup, task sizing configuration and the shared scratch directory."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmrisk.errors import InputError
from firmrisk.sources import files

TASK_ROWS = "spark.firmrisk.taskRows"
BROADCAST_BYTES = "spark.firmrisk.broadcastBytes"

# Split points, cell bounding boxes and range offsets have one entry per chunk, so this bounds their size.
MAX_CHUNKS = 32_768
MIN_CHUNK_ROWS = 40_000
# Reading up to this many Parquet footers sequentially is faster than launching a count job.
MAX_FOOTERS = 32

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_intermediates: ContextVar[list[str]] = ContextVar("intermediates")
_parquet_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName("firmrisk").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_rows(spark: SparkSession) -> int:
    """Return an operator's in-memory row budget per task."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a lookup table's measured size, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_count(spark: SparkSession, n_rows: int, cost: float = 1) -> int:
    """Return the number of chunks for `n_rows`, based on available parallelism and the per-task row budget.

    `cost` is the processing cost per row, relative to a typical row.
    """
    chunks_for_cores = min(
        math.ceil(n_rows * cost / MIN_CHUNK_ROWS),
        4 * spark.sparkContext.defaultParallelism,
    )
    chunks_for_memory = math.ceil(n_rows / task_rows(spark))
    return min(max(chunks_for_cores, chunks_for_memory, 1), MAX_CHUNKS)


def shared_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise InputError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="firmrisk-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads from it."""
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _parquet_paths[stored] = path
    return stored


def row_count(df: DataFrame) -> int:
    """Return the memoized row count. Small tables from `write_parquet` use file footers instead of a Spark job."""
    if df not in _row_counts:
        spark = df.sparkSession
        path = _parquet_paths.get(df)
        footer_counts = (
            files.parquet_row_counts(spark, path, MAX_FOOTERS) if path else None
        )
        _row_counts[df] = df.count() if footer_counts is None else sum(footer_counts)
    return _row_counts[df]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory.

    Later passes benefit from column pruning, and losing an executor does not trigger upstream recomputation.
    """
    path = scratch_path(df.sparkSession, "table")
    stored = write_parquet(df, path)
    _intermediates.get([]).append(path)
    return stored


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables created by `materialize` inside this block.

    Write or collect every result inside the block, since a DataFrame may still depend on these tables.
    """
    created_paths: list[str] = []
    token = _intermediates.set(created_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitions and the row order within them."""
    shared_scratch_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for repeated passes inside the block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that small stages do not leave cores idle.

    Returns their results in order. If a step fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side values, such as coefficients, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
