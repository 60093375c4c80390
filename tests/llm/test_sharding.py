from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, md5, octet_length

from firmrisk.errors import InputError
from firmrisk.llm.sharding import assign_shards
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
)


def size_of(row) -> int:
    return len((row.text or "").encode())


def shard(docs_df, n_shards, **options):
    """Assign shards, validate shard ids, slots and byte offsets, and return the rows grouped by shard."""
    sharded_df = assign_shards(
        docs_df, n_shards, "doc_id", octet_length("text"), **options
    )
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < n_shards
        shards[row.shard].append(row)
    assert [row.byte_offset for row in rows] == [0, *accumulate(map(size_of, rows))][
        :-1
    ]
    return shards


def test_shards_are_contiguous_and_within_one_row_of_mean_size(spark, many_pieces):
    rows = [(i * 7 % 500, generate_text(1 + i % 60, i)) for i in range(500)]
    shards = shard(create_documents_df(spark, rows), 7)
    assert [row.doc_id for shard_rows in shards.values() for row in shard_rows] == list(
        range(500)
    )
    mean_shard_size = sum(len(text) for _, text in rows) / 7
    max_row_size = max(len(text) for _, text in rows)
    assert all(
        abs(sum(map(size_of, shard_rows)) - mean_shard_size) <= max_row_size
        for shard_rows in shards.values()
    )


def test_groups_are_split_only_when_larger_than_a_shard(spark, many_pieces):
    rows = [
        (doc_id, "hot copy" if doc_id % 3 == 0 else f"text {doc_id % 50:03d}")
        for doc_id in range(600)
    ]
    shards = shard(create_documents_df(spark, rows), 8, group="text")
    shard_ids_by_text = defaultdict(set)
    for shard_id, shard_rows in shards.items():
        for row in shard_rows:
            shard_ids_by_text[row.text].add(shard_id)
    assert len(shard_ids_by_text.pop("hot copy")) == 3 and {
        len(ids) for ids in shard_ids_by_text.values()
    } == {1}
    assert all(abs(len(shard_rows) - 75) <= 8 for shard_rows in shards.values())


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    shards = shard(docs_df.withColumn("Shard", lit("old")), 4, group=md5("text"))
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert list(rows[0].asDict()) == [*docs_df.columns, "shard", "slot", "byte_offset"]
    assert sort_rows(row[:2] for row in rows) == sort_rows(make_edge_case_rows())
    assert rows[0].doc_id is None


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard(create_documents_df(spark, []), 3) == {}
    with pytest.raises(InputError, match="at least one shard"):
        shard(create_documents_df(spark, []), 0)
