"""Helpers for reading corpus tables, assigning folds and sampling training data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from firmrisk.errors import InputError
from firmrisk.llm.batches import SLICE_BYTES
from firmrisk.session import row_count

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_document_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_columns)


def prepare_texts_for_arrow(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Cap the session's Arrow batches at `SLICE_BYTES` unless a limit is set, then apply `select_document_texts`.

    The default batch of 10,000 documents uses tens of megabytes of off-heap memory per task in both the
    JVM and the Python worker. The setting must persist after this call because Spark reads it at execution time.
    """
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES, None) is None:
        conf.set(ARROW_BATCH_BYTES, str(SLICE_BYTES))
    return select_document_texts(docs, *extra_columns)


def document_key(docs: DataFrame) -> Column:
    """Build a join key that disambiguates null or duplicate ids by text hash. It sorts by `doc_id`, nulls last."""
    doc_id = docs["doc_id"].cast("long")
    text_hash = xxhash64(docs["text"].cast("string"))
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    ).alias("key")


def in_fold(id_column: str, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `n_folds`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the smallest id hashes, or return all rows if within the limit.

    The sample depends only on the ids, and only a prefiltered hash column is sorted to find the cutoff.
    """
    n_rows = row_count(df)
    if n_rows <= max_rows:
        return df
    id_hash = shiftrightunsigned(xxhash64(lit("sample"), id_column), 1)
    candidates = df.select(id_hash.alias("draw")).filter(
        col("draw") / 2.0**63 <= (2 * max_rows + 100) / n_rows
    )
    [(cutoff,)] = (
        candidates.orderBy("draw").limit(max_rows + 1).agg(F.max("draw")).collect()
    )
    return df.filter(id_hash < lit(cutoff))


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)
