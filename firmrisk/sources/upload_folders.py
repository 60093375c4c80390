"""Read a folder of uploads as rows of `workbook_id`, `file_name` and `file_bytes`.

Tasks list and open the files directly, because Spark's file listing skips empty files and names
starting with `_` or `.`. Only paths are shuffled, and the listing is never collected to the driver.

A file named `upload-<number>-...` uses that number as its ID, which also defines the entry order.
Other files, and files whose number is already in use, are identified by a hash of their path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from firmrisk.errors import InputError
from firmrisk.session import (
    materialize,
    row_count,
    shuffle_partitions,
    create_small_dataframe,
)
from firmrisk.sources import files

NUMBERED_UPLOAD = r"/upload-(-?[0-9]+)-[^/]*\z"
LISTING_SCHEMA = pa.schema({"file_name": pa.string(), "is_folder": pa.bool_()})
BYTES_PER_BATCH = 8 << 20


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` recursively."""
    return read_upload_contents(assign_workbook_ids(list_files(spark, folder)), folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list full file paths as `file_name`. Folders at the same depth are listed in parallel."""
    if not files.exists(spark, folder):
        raise InputError(f"There is no folder {folder}.")
    uri = files.task_uri(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for path in (
            path for batch in batches for path in batch["file_name"].to_pylist()
        ):
            entries = filesystem.get_file_info(fs.FileSelector(path or root))
            folder_flags = [entry.type == fs.FileType.Directory for entry in entries]
            yield pa.record_batch(
                [[entry.path for entry in entries], folder_flags], schema=LISTING_SCHEMA
            )

    listings = []
    folders_df = create_small_dataframe(spark, [("",)], "file_name string")
    while True:
        listings.append(
            materialize(
                folders_df.mapInArrow(list_entries, from_arrow_schema(LISTING_SCHEMA))
            )
        )
        folders_df = listings[-1].where("is_folder")
        if not row_count(folders_df):
            return (
                reduce(DataFrame.union, listings)
                .where(~col("is_folder"))
                .select("file_name")
            )
        folders_df = folders_df.repartition(
            min(row_count(folders_df), shuffle_partitions(spark)), "file_name"
        )


def assign_workbook_ids(
    files_df: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Add `workbook_id` from the upload number in the file name, falling back to a hash of the path.

    Each number is assigned to its first path in sort order, unless that ID is already in `taken`.
    """
    upload_number = (
        regexp_extract("file_name", NUMBERED_UPLOAD, 1)
        .try_cast("bigint")
        .alias("workbook_id")
    )
    id_lookup_df = files_df.groupBy(upload_number).agg(
        F.min("file_name").alias("file_name")
    )
    if taken is not None:
        id_lookup_df = id_lookup_df.join(taken, "workbook_id", "left_anti")
    workbook_id = coalesce("workbook_id", xxhash64("file_name")).alias("workbook_id")
    return materialize(
        files_df.join(id_lookup_df, "file_name", "left").select(
            workbook_id, "file_name"
        )
    )


def read_upload_contents(files_df: DataFrame, folder: str) -> DataFrame:
    """Repartition the (`workbook_id`, `file_name`) rows and load each file from `folder` as `file_bytes`."""
    uri = files.task_uri(files_df.sparkSession, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(uri)
        buffer, n_bytes = [], 0
        for upload in (upload for batch in batches for upload in batch.to_pylist()):
            with filesystem.open_input_file(upload["file_name"]) as stream:
                buffer.append(upload | {"file_bytes": stream.read()})
            n_bytes += len(buffer[-1]["file_bytes"])
            if n_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    paths_df = files_df.select("workbook_id", "file_name").repartition(
        shuffle_partitions(files_df.sparkSession), "workbook_id"
    )
    return paths_df.mapInArrow(
        read_files, "workbook_id bigint, file_name string, file_bytes binary"
    )
