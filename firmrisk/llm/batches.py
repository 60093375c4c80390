"""Vectorized helpers for processing Arrow text batches on executors without per-word Python loops."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `SLICE_BYTES` of text to limit task memory."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        _, slice_starts = np.unique(byte_offsets // SLICE_BYTES, return_index=True)
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
            release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise retain each allocator's peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` of all segments."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: the words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace (space, and tab through carriage return). Texts must be non-null."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_code = vocabulary.index("").as_py()
        if empty_code >= 0:
            empty_positions = np.flatnonzero(codes == empty_code)
            offsets = offsets - np.searchsorted(empty_positions, offsets)
            codes = np.delete(codes - (codes > empty_code), empty_positions)
            vocabulary = pa.concat_arrays(
                [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
            )
        return cls(vocabulary, codes, offsets.astype(np.int64))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def entries_in(self, known_words: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Map each vocabulary word to its index in `known_words`, a large array of unique words, or -1 if absent."""
        vocabulary_indices = (
            pc.index_in(known_words, self.vocabulary.cast(known_words.type))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(vocabulary_indices >= 0)
        known_indices = np.full(len(self.vocabulary), -1)
        known_indices[vocabulary_indices[matched]] = matched
        return known_indices

    def respelt(self, replacements: pa.Array) -> TokenizedTexts:
        """Return the texts with each vocabulary word substituted by its tokenized replacement."""
        tokenized = TokenizedTexts.of(replacements)
        return TokenizedTexts(
            tokenized.vocabulary,
            *self.expand(tokenized.codes, tokenized.offsets, tokenized.lengths),
        )

    def expand(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each word to its vocabulary entry's segment of `values`. Return the values and new text offsets."""
        counts = lengths[self.codes]
        return (
            values[run_indices(starts[self.codes], counts)],
            lengths_to_offsets(counts)[self.offsets],
        )
