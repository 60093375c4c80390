"""Integration tests for the corpus queries and pipeline on the sample tables."""

import html
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firmrisk.llm import queries, queries_sql
from firmrisk.llm.corpus import read_corpus_table
from firmrisk.session import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    read_rows,
)
from tests.support import assert_same_rows, run_sql


def run_corpus_sql(data_dir: str, sql: str):
    tables = {
        name: pq.read_table(Path(data_dir, f"{name}.parquet"))
        for name in ("documents", "pages", "benchmark")
    }
    return run_sql(data_dir, sql, **tables)


@pytest.fixture(scope="module")
def token_ids(data_dir, tokenizer_path):
    doc_ids, texts = zip(
        *read_rows(data_dir, "documents", "doc_id", "text"), strict=True
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return {
        doc_id: encoding.ids
        for doc_id, encoding in zip(doc_ids, encodings, strict=True)
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_document_shards(spark, data_dir):
    shards = queries.document_shards(spark, data_dir).toArrow()
    expected = run_corpus_sql(data_dir, queries_sql.DOCUMENT_SHARDS)
    assert_same_rows(shards.select(expected.column_names), expected)
    texts = read_rows(data_dir, "documents", "doc_id", "text")
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts}
    assert {row["doc_id"]: row["text_crc32"] for row in shards.to_pylist()} == checksums


def test_archived_pages(spark, data_dir):
    expected = run_corpus_sql(data_dir, queries_sql.ARCHIVE_RECORDS)
    assert_same_rows(
        queries.archived_pages(spark, data_dir).select(expected.column_names), expected
    )


def test_document_likelihoods(spark, data_dir):
    scores = queries.document_likelihoods(spark, data_dir).toArrow()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2)
        for row in scores.to_pylist()
    )
    docs_with_split = pq.read_table(Path(data_dir, "documents.parquet")).join(
        scores.select(["doc_id", "held_out"]), "doc_id"
    )
    assert_same_rows(
        scores.drop_columns("score"),
        run_sql(data_dir, queries_sql.WORD_BASELINE, documents=docs_with_split),
    )


def test_packed_documents(spark, data_dir, token_ids):
    chunks = queries.packed_documents(spark, data_dir).toPandas()
    expected = [
        (doc_id, start, checksum([*ids, 1][start : start + 2048]))
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert sorted(
        zip(chunks.doc_id, chunks.start, chunks.ids_crc32, strict=True)
    ) == sorted(expected)
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048


def test_benchmark_leaks(spark, data_dir):
    leaks_df = queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_id")
    assert_same_rows(leaks_df, run_corpus_sql(data_dir, queries_sql.VERBATIM_LEAKS))


def test_encoded_documents(spark, data_dir, token_ids):
    expected, start = [], 0
    for doc_id, ids in sorted(token_ids.items()):
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 2])))
        start += len(ids) + 1
    assert sorted(queries.encoded_documents(spark, data_dir).collect()) == expected


def test_similar_documents(spark, data_dir):
    expected = brute_force.find_jaccard_components(
        read_rows(data_dir, "documents", "doc_id", "text"), 3, "0.9"
    )
    assert sorted(queries.similar_documents(spark, data_dir).collect()) == sorted(
        row[:3] for row in expected
    )


def test_nearest_embeddings(spark, large_data_dir):
    rows = read_rows(large_data_dir, "embeddings", "vec_id", "embedding")
    nearest = brute_force.find_nearest_vectors(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    expected = {
        (query_id, *match) for query_id, matches in nearest.items() for match in matches
    }
    actual = queries.nearest_embeddings(spark, large_data_dir).drop("rank").collect()
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_toxicity_scores_on_held_out_labels(spark, large_data_dir):
    scores_df = (
        queries.toxicity_scores(spark, large_data_dir)
        .where("held_out")
        .drop("passages")
    )
    pdf = scores_df.join(
        read_corpus_table(spark, large_data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        pdf.predicted[pdf.toxic == 1].mean() > 0.9
        and pdf.predicted[pdf.toxic == 0].mean() < 0.01
    )


def test_page_texts(spark, data_dir):
    expected = {}
    for page_id, page in read_rows(data_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected[page_id] = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, data_dir).collect()
    } == expected


def test_pipeline_stages_remove_only_expected_documents(spark, data_dir):
    edge_case_rows = [
        (doc_id and doc_id + 10**6, text) for doc_id, text in make_edge_case_rows()
    ]
    docs_df = read_corpus_table(spark, data_dir, "documents")
    docs_df = docs_df.unionByName(
        create_documents_df(spark, edge_case_rows), allowMissingColumns=True
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        stage_outputs.append(docs_df.select("doc_id", "text").collect())
    non_toxic_ids, deduplicated_ids, clean_ids = (
        {doc_id for doc_id, _ in rows} for rows in stage_outputs
    )

    labels = read_rows(data_dir, "labels", "doc_id", "toxic")
    assert np.mean([doc_id in non_toxic_ids for doc_id, toxic in labels if toxic]) < 0.3
    assert (
        np.mean([doc_id in non_toxic_ids for doc_id, toxic in labels if not toxic])
        > 0.98
    )
    assert deduplicated_ids == {
        min_id
        for _, _, min_id, _ in brute_force.find_jaccard_components(
            stage_outputs[0], 5, "0.8"
        )
    }
    assert clean_ids == deduplicated_ids - set(
        run_corpus_sql(data_dir, queries_sql.VERBATIM_LEAKS)["doc_id"].to_pylist()
    )
    first_chunks_df = (
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .where("start = 0")
        .select("doc_id")
    )
    assert sort_rows(first_chunks_df.collect()) == sort_rows(zip(clean_ids))


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(Path(data_dir, f"{name}.parquet"))[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
