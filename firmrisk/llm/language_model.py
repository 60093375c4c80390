"""Scores documents with a unigram subword language model, marginalized over all segmentations (Kudo 2018).

Pieces never span whitespace, so a document's lattice is a chain of word lattices and its marginal
probability is the product of the word probabilities and the end token probability. Each distinct
word in the corpus is therefore scored only once. Frequent words are then broadcast, up to a size
limit, and the rest are joined. The join is not skewed because the hot keys are the ones broadcast.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    signum,
    when,
)
from sentencepiece import SentencePieceProcessor

from firmrisk.llm.batches import (
    TokenizedTexts,
    list_array,
    lengths_to_offsets,
    slice_text_batches,
)
from firmrisk.llm.corpus import prepare_texts_for_arrow
from firmrisk.llm.lattice import PieceTrie, expected_counts, log_likelihoods
from firmrisk.session import broadcast_bytes, materialize

# The end-of-document token is the empty string, which cannot collide with a real word.
END_TOKEN = ""
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
FLUSH_THRESHOLD_WORDS = 1 << 19
BYTES_PER_ENTRY = 28


@dataclass(frozen=True)
class UnigramModel:
    """Subword pieces, including every single byte, and their log-probabilities plus a final one for the end token."""

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the vocabulary and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores, which are all integers, are negated ranks
        and are converted to probabilities using Zipf's law. Bytes missing from the vocabulary get
        the minimum piece probability, and the end token gets the mean.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            index
            for index in range(len(processor))
            if not any(is_special(index) for is_special in special_checks)
        ]
        scores = np.array([processor.get_score(index) for index in ids])
        weights = (
            1 / (1 + np.minimum(-scores, len(ids)))
            if (scores == scores.round()).all()
            else np.exp(scores)
        )
        piece_weights = {bytes([byte]): weights.min() for byte in range(256)}
        pieces = [
            processor.id_to_piece(index).replace(WORD_START, " ").encode()
            for index in ids
        ]
        piece_weights |= zip(pieces, weights, strict=True)
        return cls(
            list(piece_weights),
            _to_log_probabilities(np.array([*piece_weights.values(), weights.mean()])),
        )

    def adapted(
        self, word_counts: DataFrame, n_end_tokens: int, prior_tokens: float
    ) -> UnigramModel:
        """Return the model after one expectation-maximization step on `word` and `n_train`, with the same pieces.

        The current scores act as a prior worth `prior_tokens` observed pieces, so no probability drops to zero.
        """
        broadcast_model = self._broadcast(word_counts.sparkSession)

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables, log_probabilities = broadcast_model.value
            trie = PieceTrie(*tables)
            counts = np.zeros(len(log_probabilities))
            for batch in batches:
                for indices, arcs in trie.lattices(batch["word"]):
                    counts += expected_counts(
                        arcs, log_probabilities, batch["n_train"].to_numpy()[indices]
                    )
            yield pa.record_batch(
                {"piece": np.flatnonzero(counts), "expected": counts[counts > 0]}
            )

        train_words = word_counts.filter(col("n_train") > 0).select("word", "n_train")
        totals = (
            train_words.mapInArrow(
                compute_expected_counts, "piece long, expected double"
            )
            .groupBy("piece")
            .sum("expected")
            .toArrow()
        )
        counts = prior_tokens * np.exp(self.log_probabilities)
        counts[totals[0].to_numpy()] += totals[1].to_numpy()
        counts[-1] += n_end_tokens
        return replace(self, log_probabilities=_to_log_probabilities(counts))

    def score_words(self, word_counts: DataFrame) -> DataFrame:
        """Add `word_score`, the log10 marginal probability of each `word`."""
        broadcast_model = self._broadcast(word_counts.sparkSession)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables, log_probabilities = broadcast_model.value
            trie = PieceTrie(*tables)
            for batch in batches:
                scores = np.empty(len(batch))
                for indices, arcs in trie.lattices(batch["word"]):
                    scores[indices] = log_likelihoods(
                        arcs, log_probabilities
                    ) / math.log(10)
                yield batch.append_column("word_score", pa.array(scores))

        return word_counts.mapInArrow(
            score_batches, word_counts.withColumn("word_score", lit(0.0)).schema
        )

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast(
            (PieceTrie.tables(self.pieces), self.log_probabilities)
        )


def score_documents(
    docs: DataFrame,
    model: UnigramModel,
    held_out: Column,
    adaptation_steps: int = 2,
    prior_tokens: float = 10_000,
) -> DataFrame:
    """Adapt the model to the documents that are not `held_out`, then score all documents.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the
    log10 probability of the text) and `base_score` (the same under a word-level model with add-one
    smoothing). If `adaptation_steps` is 0, the vocabulary's original scores are used.

    A null or empty text contains only the end token. Each row is counted and scored independently, even
    if its id is null or duplicated. A null `held_out` marks a training row. Empty input returns no rows.
    """
    texts = prepare_texts_for_arrow(
        docs, coalesce(held_out, lit(False)).alias("held_out")
    )
    counts = materialize(_count_words(texts))
    totals = _Totals.of(counts)
    words = counts.filter(col("word") != END_TOKEN)
    for _ in range(adaptation_steps):
        model = model.adapted(words, totals.n_ends, prior_tokens)
    scored_words = materialize(model.score_words(words))

    is_frequent = _log2_frequency_bucket() >= totals.lowest_broadcast_octave
    frequent_sums = _sum_frequent_words(texts, scored_words.filter(is_frequent))
    frequent_sums = materialize(
        frequent_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        frequent_sums.select("row", explode("rare_words").alias("word"))
        .join(scored_words.filter(~is_frequent), "word")
        .groupBy("row")
        .agg(
            *[
                F.sum(value).alias(f"rare_{name}")
                for name, value in _word_contributions().items()
            ]
        )
    )
    sums = {
        name: col(name) + coalesce(f"rare_{name}", lit(0))
        for name in _word_contributions()
    }
    n_tokens = col("n_words") + 1
    log_smoothed_total = math.log10(totals.n_tokens + totals.n_distinct + 1)
    return frequent_sums.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (sums["known"].cast("long") + int(totals.n_ends > 0)).alias("n_known"),
        lit(totals.n_tokens).cast("long").alias("train_tokens"),
        (
            sums["log_count"]
            + math.log10(totals.n_ends + 1)
            - n_tokens * log_smoothed_total
        ).alias("base_score"),
        (
            sums["log_probability"] + float(model.log_probabilities[-1]) / math.log(10)
        ).alias("score"),
    )


@dataclass(frozen=True)
class _Totals:
    """Training token totals and the lowest log2 frequency bucket included in the size-limited broadcast."""

    n_tokens: int
    n_distinct: int
    n_ends: int
    lowest_broadcast_octave: int

    @classmethod
    def of(cls, counts: DataFrame) -> _Totals:
        n_train = col("n_train")
        bucket_stats = counts.groupBy(_log2_frequency_bucket().alias("octave")).agg(
            F.sum(n_train).alias("n_tokens"),
            count_if(n_train > 0).alias("n_distinct"),
            F.sum(when(col("word") == END_TOKEN, n_train).otherwise(0)).alias("n_ends"),
            F.sum(octet_length("word") + BYTES_PER_ENTRY).alias("n_bytes"),
        )
        sums, min_broadcast_bucket = defaultdict(int), 64
        for row in sorted(bucket_stats.collect(), reverse=True):
            for name, value in row.asDict().items():
                sums[name] += value
            if sums["n_bytes"] <= broadcast_bytes(counts.sparkSession):
                min_broadcast_bucket = row.octave
        return cls(
            sums["n_tokens"], sums["n_distinct"], sums["n_ends"], min_broadcast_bucket
        )


def _log2_frequency_bucket() -> Column:
    return floor(log2("n_all"))


def _word_contributions() -> dict[str, Column]:
    """Return the values that each occurrence of a scored word adds to its document's totals."""
    n_train = col("n_train")
    return {
        "known": signum(n_train),
        "log_count": log10(n_train + 1),
        "log_probability": col("word_score"),
    }


def _to_log_probabilities(weights: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(weights / weights.sum(), np.finfo(float).tiny))


def _count_words(texts: DataFrame) -> DataFrame:
    """Count `n_train` and `n_all` per `word`. Map-side aggregation limits the rows shuffled for frequent words."""

    def flush_counts(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(buffer).group_by("word", use_threads=False)
        buffer.clear()
        aggregated = grouped.aggregate([("n_train", "sum"), ("n_all", "sum")])
        return aggregated.rename_columns(["word", "n_train", "n_all"]).to_batches()

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            is_training = ~batch["held_out"].to_numpy(False)
            n_train = np.bincount(
                words.codes[np.repeat(is_training, words.lengths)],
                minlength=len(words.vocabulary),
            )
            batch_counts = {
                "word": pa.concat_arrays(
                    [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
                ),
                "n_train": np.append(n_train, is_training.sum()),
                "n_all": np.append(np.bincount(words.codes), len(batch)),
            }
            buffer.append(pa.table(batch_counts))
            if sum(map(len, buffer)) >= FLUSH_THRESHOLD_WORDS:
                yield from flush_counts(buffer)
        if buffer:
            yield from flush_counts(buffer)

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_partition_words, "word string, n_train long, n_all long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def _sum_frequent_words(texts: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Sum the contributions of each document's frequent words and collect the others in `rare_words`."""
    names = list(_word_contributions())
    lookup = frequent_words.select(
        "word", *[value.alias(name) for name, value in _word_contributions().items()]
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        lookup.toArrow().combine_chunks()
    )

    def sum_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = broadcast_lookup.value
        values = {name: np.append(table[name].to_numpy(), 0) for name in names}
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            lookup_indices, doc_indices = words.entries_in(table["word"]), words.owners
            is_rare = (lookup_indices < 0)[words.codes]
            sums = {
                name: np.bincount(
                    doc_indices, values[name][lookup_indices][words.codes], len(batch)
                )
                for name in names
            }
            rare_words = list_array(
                lengths_to_offsets(is_rare)[words.offsets],
                words.vocabulary.take(words.codes[is_rare]),
            )
            doc_columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": words.lengths,
            }
            yield pa.record_batch(
                doc_columns
                | {"rare_words": rare_words}
                | {name: sums[name].astype(float) for name in names}
            )

    sum_columns = ", ".join(f"{name} double" for name in names)
    schema = f"doc_id long, held_out boolean, n_words long, rare_words array<string>, {sum_columns}"
    return texts.mapInArrow(sum_contributions, schema)
