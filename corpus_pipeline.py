"""Pipeline that cleans raw documents and packs them into training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so losing an executor never recomputes an earlier stage.

Documents without text pass the toxicity, deduplication and decontamination stages and are packed as
a single end token. Null ids and nulls in other columns are preserved, as are any extra columns until
packing. Repeated rows with text are treated as duplicates. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from firmrisk.llm.corpus import read_corpus_table
from firmrisk.llm.decontamination import Decontaminator
from firmrisk.llm.jaccard_join import JaccardJoin
from firmrisk.llm.queries import packing_layout
from firmrisk.llm.toxicity import ToxicityModel
from firmrisk.session import (
    create_session,
    discarding_intermediates,
    scratch_path,
    write_parquet,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep the documents classified as clean."""
    return ToxicityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels")).remove(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, Jaccard threshold 0.8) and keep the smallest id per cluster."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return Decontaminator(shingle_words=5, threshold=0.8).remove(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, returning one row per document segment."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain `labels` and `benchmark`.

    Each stage writes to a subdirectory of `output_dir`, which defaults to a new directory in shared scratch storage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    base_dir = output_dir or scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        with discarding_intermediates(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the results of the stages")
    args = parser.parse_args()
    run(create_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
