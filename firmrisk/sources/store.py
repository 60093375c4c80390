"""Parquet tables with atomic commits, stored in a job's output folder.

Each write goes to a new folder and becomes visible only once a commit file references it. A failed
job therefore leaves the previous state readable, reruns add no duplicates, and no data is deleted.
Commits are numbered, and the latest one fully describes the table. Concurrent writers to the same
table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from firmrisk.errors import InputError
from firmrisk.operators.panel import latest_per_key
from firmrisk.session import (
    concurrently,
    scratch_path,
    shuffle_partitions,
    create_small_dataframe,
    write_parquet,
)
from firmrisk.sources import files

# Compact a bucket after this many upserts to keep reads cheap.
MAX_UPSERTS = 16
# The single bucket name of an unbucketed table, and the subfolder prefix of a bucketed table.
WHOLE, BUCKET = "", "bucket="

DataFrameSource = DataFrame | Callable[[], DataFrame]


class Table:
    """A table consisting of its last `replace` plus any subsequent appends or upserts.

    A commit records the `schema` and each bucket's `layers`: its data folders, oldest first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_commit(0)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored data."""
        folder = uuid.uuid4().hex
        stored_df = write_parquet(df, f"{self.path}/{folder}")
        self._commit({"schema": df.schema.jsonValue(), "layers": {WHOLE: [folder]}})
        return stored_df

    def replace_files(self, write_fn: Callable[[str], None]) -> None:
        """Overwrite the table with the files that `write_fn` writes to a given folder, in any format."""
        folder = uuid.uuid4().hex
        write_fn(f"{self.path}/{folder}")
        self._commit({"layers": {WHOLE: [folder]}})

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been appended. Assumes batch IDs are increasing."""
        return self.exists() and self._state().get("batch_id", -1) >= batch_id

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if `batch_id` is already committed."""
        if not self.has_batch(batch_id):
            self._add_layer(
                df,
                (self._state() if self.exists() else {"layers": {}})
                | {"batch_id": batch_id},
            )

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], bucket_by: str | None = None
    ) -> None:
        """Upsert rows by `key_columns`, which must be a unique key of `df`. Only `df` is written, as a new layer.

        The first upsert may set `bucket_by` to a key column. The table is then hash-partitioned on it
        into one bucket per shuffle partition, and each bucket is compacted independently.
        """
        initial_state = {
            "layers": {},
            "bucket_by": bucket_by,
            "n_buckets": shuffle_partitions(self.spark),
        }
        state = self._add_layer(
            df,
            (self._state() if self.exists() else initial_state)
            | {"key": list(key_columns)},
        )
        retained_layers = {
            bucket: folders
            for bucket, folders in state["layers"].items()
            if len(folders) <= MAX_UPSERTS
        }
        if buckets_to_compact := state["layers"].keys() - retained_layers.keys():
            self._add_layer(
                self._read(state, buckets_to_compact),
                state | {"layers": retained_layers},
            )

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets that the rows of `touched_by` hash to.

        Later writes do not affect the returned DataFrame.
        """
        state = self._state()
        if touched_by is None or not state.get("bucket_by"):
            return self._read(state, state["layers"])
        return self._read(
            state,
            {
                f"{BUCKET}{n}"
                for (n,) in touched_by.select(_bucket_id(state)).distinct().collect()
            },
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist, e.g. before a stream's first batch."""
        return (
            self.read()
            if self.exists()
            else create_small_dataframe(self.spark, [], schema)
        )

    def folders(self) -> list[str]:
        """List the data folders referenced by the latest commit. Other data folders are safe to delete."""
        return sorted(
            {
                f"{self.path}/{folder}"
                for folders in self._state()["layers"].values()
                for folder in folders
            }
        )

    def _read(self, state: dict, buckets: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = [
            [
                f"{self.path}/{folder}/{bucket}"
                for folder in state["layers"].get(bucket, [])
            ]
            for bucket in buckets
        ]
        paths_by_layer = [list(filter(None, layer)) for layer in zip_longest(*paths)]
        if not paths_by_layer:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if "key" in state and len(paths_by_layer) > 1:
            return _merge_layers(
                [reader.parquet(*layer) for layer in paths_by_layer], state["key"]
            )
        return reader.parquet(*[path for layer in paths_by_layer for path in layer])

    def _add_layer(self, df: DataFrame, state: dict) -> dict:
        folder, buckets = uuid.uuid4().hex, [WHOLE]
        path = f"{self.path}/{folder}"
        if state.get("bucket_by"):
            bucketed_df = df.withColumn("bucket", _bucket_id(state)).repartition(
                state["n_buckets"], state["bucket_by"]
            )
            bucketed_df.sortWithinPartitions("bucket", *state["key"]).write.parquet(
                path, partitionBy="bucket"
            )
            buckets = [
                name
                for name in files.list_names(self.spark, path)
                if name.startswith(BUCKET)
            ]
        else:
            df.write.parquet(path)
        layers = state["layers"] | {
            bucket: [*state["layers"].get(bucket, []), folder] for bucket in buckets
        }
        return self._commit(state | {"schema": df.schema.jsonValue(), "layers": layers})

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}"

    def _has_commit(self, version: int) -> bool:
        return files.exists(self.spark, self._commit_path(version))

    def _n_commits(self) -> int:
        """Count commits using exponential search, which avoids listing the commit log."""
        upper = 0
        while self._has_commit(upper):
            upper = 2 * upper + 1
        return bisect_left(
            range(upper),
            True,
            lo=(upper + 1) // 2,
            key=lambda version: not self._has_commit(version),
        )

    def _state(self) -> dict:
        if not (n_commits := self._n_commits()):
            raise InputError(f"No table has been written to {self.path}.")
        return json.loads(files.read_text(self.spark, self._commit_path(n_commits - 1)))

    def _commit(self, state: dict) -> dict:
        files.write_text(
            self.spark, self._commit_path(self._n_commits()), json.dumps(state)
        )
        return state


def _bucket_id(state: dict) -> Column:
    return pmod(F.hash(state["bucket_by"]), lit(state["n_buckets"]))


def _merge_layers(layers: list[DataFrame], key_columns: Sequence[str]) -> DataFrame:
    """Merge layers, keeping the latest row for each key. The first layer is assumed to be the largest."""
    base_df, updates_df, *later_layers = layers
    if later_layers:
        indexed_layers = [
            df.withColumn("_layer", lit(index))
            for index, df in enumerate([updates_df, *later_layers])
        ]
        updates_df = latest_per_key(
            reduce(DataFrame.union, indexed_layers), key_columns, ["_layer"]
        ).drop("_layer")
    join_condition = [
        base_df[name].eqNullSafe(updates_df[name]) for name in key_columns
    ]
    return base_df.join(updates_df, join_condition, "left_anti").union(updates_df)


class Store:
    """A collection of tables under `folder`, which defaults to a new folder in the shared scratch space.

    With `keep_written`, writes to existing tables are skipped, so a job rerun on the same input
    resumes instead of overwriting its results.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, keep_written: bool = False
    ):
        self.spark = spark
        self.folder = folder or scratch_path(spark, "output")
        self._keep_written = keep_written

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}")

    def is_done(self, *names: str) -> bool:
        """Return whether `keep_written` is set and all the named tables already exist."""
        return self._keep_written and all(self.table(name).exists() for name in names)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def write(self, name: str, source: DataFrameSource) -> DataFrame:
        """Overwrite a table and return the stored data. A callable `source` is not invoked if the write is skipped."""
        if self.is_done(name):
            return self.read(name)
        return self.table(name).replace(
            source if isinstance(source, DataFrame) else source()
        )

    def write_all(self, tables: Mapping[str, DataFrameSource]) -> list[DataFrame]:
        """Write multiple tables concurrently."""
        return concurrently(
            self.spark,
            *[partial(self.write, name, source) for name, source in tables.items()],
        )

    def write_files(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Overwrite an artifact that is not a Parquet table, such as an MLlib model."""
        if not self.is_done(name):
            self.table(name).replace_files(write_fn)
