"""Encode word n-gram (shingle) sets as sorted 63-bit keys, globally ordered with rare shingles first.

The ordering uses hash-bucketed counts over the whole corpus. Approximate counts are sufficient: any
ordering shared by all tasks gives the same join result, and a better one only reduces the candidate count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from firmrisk.llm.batches import (
    TokenizedTexts,
    distinct,
    lengths_to_offsets,
    run_indices,
    slice_text_batches,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Key layout, from high to low bits: shingle frequency level, mean log word frequency, shingle hash.
LEVEL_BITS, COMMONNESS_BITS, HASH_BITS = 4, 7, 52
COUNTERS_PER_ROW = 1 << 13
COUNTER_SCHEMA = "row long, counters binary"


@dataclass(frozen=True)
class Shingles:
    """Word n-grams for a batch of ASCII-lowercased texts. A text with fewer than `width` words forms one n-gram."""

    word_hashes: np.ndarray
    padded_codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles, padding each text with `width - 1` empty words so no n-gram crosses a text boundary."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        vocabulary = [*words.vocabulary.cast(pa.large_binary()).to_numpy(False), b""]
        padded_codes = np.insert(
            words.codes, np.repeat(words.offsets[1:], width - 1), len(vocabulary) - 1
        )
        counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
        starts = run_indices(
            words.offsets[:-1] + (width - 1) * np.arange(len(counts)), counts
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
        return cls(word_hashes, padded_codes, starts, lengths_to_offsets(counts), width)

    def columns(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Look up each word in `word_values` and return one shifted array per position in the n-gram."""
        values = word_values[self.padded_codes]
        return [
            values[shift : len(values) - self.width + 1 + shift]
            for shift in range(self.width)
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every n-gram, concatenated in text order."""
        hashes = np.uint64(0)
        for column in self.columns(self.word_hashes):
            hashes = ((hashes ^ (hashes >> 29)) + column) * HASH_MULTIPLIER
        return hashes[self.starts]


@dataclass(frozen=True)
class ShingleOrder:
    """A global ordering based on one-byte log frequencies, with `2 ** bits` buckets each for shingles and words."""

    width: int
    bits: int
    levels: np.ndarray
    commonness: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, width: int, bits: int) -> ShingleOrder:
        """Count shingles and words across the corpus. Only fixed-size aggregates are collected to the driver."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counters = np.zeros((2, 1 << bits), np.int64)
            for batch in slice_text_batches(batches):
                shingles = Shingles.of(batch["text"], width)
                word_counts = np.bincount(
                    shingles.padded_codes, minlength=len(shingles.word_hashes)
                )
                np.add.at(counters[0], _hash_buckets(shingles.hashes(), bits), 1)
                np.add.at(
                    counters[1], _hash_buckets(shingles.word_hashes, bits), word_counts
                )
            yield _pack_counters(enumerate(counters.reshape(-1, COUNTERS_PER_ROW)))

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _pack_counters(_sum_counters(batches).items())

        partial_counts_df = texts.select("text").mapInArrow(
            count_partition, COUNTER_SCHEMA
        )
        total_counts_df = partial_counts_df.repartition("row").mapInArrow(
            merge_counts, COUNTER_SCHEMA
        )
        counters = np.zeros((2, 1 << bits), np.float32)
        for row, values in _sum_counters(
            total_counts_df.toArrow().to_batches()
        ).items():
            counters.reshape(-1, COUNTERS_PER_ROW)[row] = values

        # Hash collisions among rare shingles inflate every bucket, so only counts above that noise are informative.
        noise_floor = np.median(counters[0])
        excess = np.maximum(counters[0] - noise_floor, 0) / (
            4 * np.sqrt(noise_floor) + 2
        )
        levels = np.minimum(np.log2(1 + excess), (1 << LEVEL_BITS) - 1).astype(np.uint8)
        return cls(width, bits, levels, np.log2(1 + counters[1]).astype(np.uint8))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle keys in ascending order."""
        shingles = Shingles.of(texts, self.width)
        hashes = shingles.hashes()
        word_log_counts = self.commonness[
            _hash_buckets(shingles.word_hashes, self.bits)
        ].astype(np.int32)
        scaled_mean_log_counts = (
            3 * sum(shingles.columns(word_log_counts))[shingles.starts] // self.width
        )
        rank = (
            self.levels[_hash_buckets(hashes, self.bits)].astype(np.int64)
            << COMMONNESS_BITS
        )
        rank |= np.minimum(scaled_mean_log_counts, (1 << COMMONNESS_BITS) - 1)
        keys = rank << HASH_BITS | _hash_buckets(hashes, HASH_BITS)
        return [
            distinct(keys[start:end])
            for start, end in pairwise(shingles.offsets.tolist())
        ]


def _hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def _pack_counters(rows: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    compressed = {
        row: pa.compress(values, "zstd", asbytes=True)
        for row, values in rows
        if values.any()
    }
    columns = [
        pa.array(compressed.keys(), pa.int64()),
        pa.array(compressed.values(), pa.binary()),
    ]
    return pa.record_batch(columns, ["row", "counters"])


def _sum_counters(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = defaultdict(int)
    for batch in batches:
        for row, compressed in zip(
            batch["row"].to_pylist(), batch["counters"].to_pylist(), strict=True
        ):
            sums[row] += np.frombuffer(
                pa.decompress(compressed, 8 * COUNTERS_PER_ROW, "zstd"), np.int64
            )
    return sums
