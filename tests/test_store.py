from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from firmrisk.errors import InputError
from firmrisk.session import (
    concurrently,
    discarding_intermediates,
    materialize,
    shared_scratch_dir,
    create_small_dataframe,
)
from firmrisk.sources import files
from firmrisk.sources.store import MAX_UPSERTS, Store
from tests.support import Stopped, collect_sorted_rows, stopping_at


def create_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_interrupted_write_leaves_table_unchanged(spark, store):
    with pytest.raises(InputError, match="No table"):
        store.read("pairs")
    first_snapshot = store.write("pairs", create_key_value_df(spark, ("a", 1)))
    with stopping_at("pairs"), pytest.raises(Stopped):
        store.write("pairs", create_key_value_df(spark, ("b", 2)))
    assert collect_sorted_rows(store.read("pairs")) == [("a", 1)]
    store.write("pairs", create_key_value_df(spark, ("c", 3)))
    assert (
        collect_sorted_rows(first_snapshot),
        collect_sorted_rows(store.read("pairs")),
    ) == ([("a", 1)], [("c", 3)])


def test_append_is_idempotent_per_batch_id(spark, store):
    for batch_id in (1, 11, 1):
        store.table("pairs").append(
            create_key_value_df(spark, ("a", batch_id)), batch_id
        )
    assert collect_sorted_rows(store.read("pairs")) == [("a", 1), ("a", 11)]


def test_upserts_replace_by_key_and_are_compacted_periodically(spark, store):
    table, expected = store.table("pairs"), {}
    for i in range(MAX_UPSERTS + 3):
        changes = {None: i, str(i % 5): i}
        table.upsert(create_key_value_df(spark, *changes.items()), ["key"])
        expected |= changes
    assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
        expected.items(), key=str
    )
    assert len(table.folders()) == 3


def test_upserts_compact_only_affected_bucket_without_listing_commits(spark, store):
    def get_files_by_bucket() -> dict[str, str]:
        return {Path(path).parent.name: path for path in table.read().inputFiles()}

    table = store.table("pairs")
    table.upsert(
        create_key_value_df(spark, *[(str(i), 0) for i in range(60)]),
        ["key"],
        bucket_by="key",
    )
    files_before = get_files_by_bucket()
    with mock.patch.object(
        files, "list_names", wraps=files.list_names
    ) as list_names_spy:
        for i in range(MAX_UPSERTS):
            table.upsert(create_key_value_df(spark, ("7", i + 1)), ["key"])
    assert not any("_commits" in call.args[1] for call in list_names_spy.call_args_list)
    assert len(table.read().inputFiles()) == len(files_before) == 8
    assert (
        sum(
            path != files_before[bucket]
            for bucket, path in get_files_by_bucket().items()
        )
        == 1
    )
    assert dict(collect_sorted_rows(table.read())) == {str(i): 0 for i in range(60)} | {
        "7": MAX_UPSERTS
    }


def test_resumed_store_does_not_rebuild_existing_table(spark, store):
    store.write("pairs", create_key_value_df(spark, ("a", 1)))
    resumed_store = Store(spark, store.folder, keep_written=True)
    assert collect_sorted_rows(
        resumed_store.write("pairs", lambda: pytest.fail("built again"))
    ) == [("a", 1)]


def test_intermediate_tables_are_written_to_shared_scratch_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_scratch_dir(spark).removeprefix("file:") in path


def test_only_intermediates_created_inside_context_are_deleted(spark, store):
    def create_intermediate() -> Path:
        [uri] = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(uri).path)

    existing_path = create_intermediate()
    with discarding_intermediates(spark):
        scoped_paths = [
            create_intermediate(),
            *concurrently(spark, create_intermediate),
        ]
        store.write("pairs", create_key_value_df(spark, ("a", 1)))
    assert [
        path.exists() for path in (existing_path, *scoped_paths, create_intermediate())
    ] == [True, False, False, True]
    assert collect_sorted_rows(store.read("pairs")) == [("a", 1)]


def test_cluster_requires_checkpoint_dir_config():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert shared_scratch_dir(configured_session) == "hdfs:/shared"
