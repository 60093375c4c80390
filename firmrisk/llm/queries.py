"""Queries that run each corpus operator on the full tables in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, unhex

from firmrisk.llm.corpus import (
    select_document_texts,
    in_fold,
    read_corpus_table,
    resolve_vocabulary_path,
)
from firmrisk.llm.decontamination import Decontaminator
from firmrisk.llm.extraction import ContentExtractor
from firmrisk.llm.jaccard_join import JaccardJoin
from firmrisk.llm.language_model import UnigramModel, score_documents
from firmrisk.llm.packing import split_documents, assign_sequences
from firmrisk.llm.sharding import assign_shards
from firmrisk.llm.token_files import read_token_files, write_token_files
from firmrisk.llm.toxicity import ToxicityModel
from firmrisk.llm.vector_search import VectorIndex
from firmrisk.llm.warc import read_archive, write_archive
from firmrisk.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing the shards by byte size.

    A document's size is its UTF-8 byte length plus a separator. Duplicate texts are kept together.
    """
    docs = select_document_texts(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    return assign_shards(
        docs, n_shards, order="doc_id", size="size", group="digest"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files under `output` and return each record's metadata, read back through the index."""
    output_dir = output or scratch_path(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_archive(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword model and a word-level baseline, both trained with one seventh held out."""
    model = UnigramModel.from_sentencepiece(
        resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        model,
        held_out=in_fold("doc_id", 2, 7),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens and return each piece's sequence and offset."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per piece with its position in the document, token id checksum and sequence assignment."""
    pieces = split_documents(
        docs,
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        end_id=1,
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequences(piece_metadata, SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that contains a benchmark item, with the item and the position of the match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().find(docs, benchmark)


def encoded_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as compressed files under `output`, then read them back and return per-document metadata."""
    output_dir = output or scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages. A fifth of the labels is held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 0, 5)
    predicted = (col("score") >= 0.5).cast("int")
    scores = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights trained on the pages that have article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return ContentExtractor.fit(pages).extract(pages)
