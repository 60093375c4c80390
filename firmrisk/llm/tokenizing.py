"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from firmrisk.llm.batches import TokenizedTexts, lengths_to_offsets, run_indices

ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 256
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
BARE_WORD = f"^{LATIN_WORD_PATTERN}$"
PLAIN_WORD = f"^{LATIN_WORD_PATTERN}[.,]?$"


def shared_encoder(spark: SparkSession, tokenizer_path: str) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder. The tokenizer file only needs to exist on the driver."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _normalize_word_variants(words: TokenizedTexts) -> TokenizedTexts:
    """Rewrite `Word,` as `word ,`. Applies only to plain Latin words, which Unicode normalization cannot affect."""
    normalized = pc.ascii_lower(words.vocabulary)
    for punct in ".,":
        normalized = pc.replace_substring(normalized, punct, f" {punct}")
    return words.respelt(
        pc.if_else(
            pc.match_substring_regex(words.vocabulary, PLAIN_WORD),
            normalized,
            words.vocabulary,
        )
    )


class WordIndex:
    """Assigns sequential indices to words. Lookups use a hash, then compare strings to guard against collisions."""

    def __init__(self, word_hash: Callable[[str], int] = hash):
        self.words = pa.array([], pa.large_string())
        self._hash = word_hash
        self._sorted_hashes = np.empty(0, np.int64)
        self._numbers = np.empty(0, np.int32)

    def add(self, words: pa.Array) -> np.ndarray:
        """Return the indices of the given distinct words, appending any that are not found to `self.words`."""
        hashes = np.fromiter(
            map(self._hash, words.to_numpy(False)), np.int64, len(words)
        )
        hash_order = np.argsort(hashes)
        words = words.take(hash_order).cast(self.words.type)
        hashes = hashes[hash_order]
        positions = np.searchsorted(self._sorted_hashes, hashes)
        indices = np.zeros(len(words), np.int32)
        is_new = np.ones(len(words), bool)
        if len(self.words):
            indices = self._numbers.take(positions, mode="clip")
            is_new = pc.not_equal(self.words.take(indices), words).to_numpy(False)

        indices[is_new] = len(self.words) + np.arange(is_new.sum())
        self.words = pa.concat_arrays([self.words, words.filter(is_new)])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[is_new], hashes[is_new]
        )
        self._numbers = np.insert(self._numbers, positions[is_new], indices[is_new])
        return indices[np.argsort(hash_order)]

    def keep(self, indices: np.ndarray) -> None:
        """Retain only the words at `indices` and reindex them in the given order."""
        new_indices = np.full(len(self.words), -1, np.int32)
        new_indices[indices] = np.arange(len(indices))
        is_retained = new_indices[self._numbers] >= 0
        self.words = self.words.take(indices)
        self._sorted_hashes, self._numbers = (
            self._sorted_hashes[is_retained],
            new_indices[self._numbers[is_retained]],
        )


class Encoder:
    """A caching encoder whose ids match those of `tokenizers` with `add_special_tokens=False`.

    Tokenizers that use an end-of-word suffix and discard whitespace encode words independently of context.
    For these, each distinct word is tokenized once and then served from a bounded cache. If the tokenizer
    is also case-insensitive and splits on punctuation, those variants of a word share one cache entry.
    """

    def __init__(self, definition: str, cached_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._separator = next(
            (token for token in config["added_tokens"] if token["special"]), None
        )
        drops_whitespace = self._ids(" a \t\n\x0b\x0c\r b. ") == self._ids(
            "a"
        ) + self._ids("b.")
        suffix = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = bool(suffix and self._separator and drops_whitespace)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._merges_variants = all(
            self._ids(f"The Été{punct}") == self._ids(f"the Été {punct}")
            for punct in ".,"
        )
        self._capacity = cached_words
        self._index = WordIndex()
        self._word_ids = np.empty(0, ID_DTYPE)
        self._lengths = np.empty(0, np.int32)
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text boundary offsets."""
        if self._by_word:
            words = TokenizedTexts.of(texts)
            words = _normalize_word_variants(words) if self._merges_variants else words
            entries = self._entries(words)
            ids, offsets = words.expand(
                self._word_ids,
                lengths_to_offsets(self._lengths)[entries],
                self._lengths[entries],
            )
        else:
            ids, lengths = self._encode_each(texts.to_pylist())
            offsets = lengths_to_offsets(lengths)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _entries(self, words: TokenizedTexts) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        if (
            len(self._lengths) > self._capacity
            or self._index.words.nbytes > 32 * self._capacity
        ):
            self._evict()
        entries = self._index.add(words.vocabulary)
        ids, lengths = self._encode_words(self._index.words[len(self._lengths) :])
        self._word_ids = np.concatenate([self._word_ids, ids])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._uses = np.concatenate([self._uses, np.zeros_like(lengths)])
        self._uses[entries] += 1
        return entries

    def _evict(self) -> None:
        """Evict the least frequently used half of the cache."""
        retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._index.keep(retained)
        self._word_ids = self._word_ids[
            run_indices(
                lengths_to_offsets(self._lengths)[retained], self._lengths[retained]
            )
        ]
        self._lengths, self._uses = self._lengths[retained], self._uses[retained] // 2

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts. Alphabetic Latin words use a fast path."""
        is_alpha = pc.match_substring_regex(words, BARE_WORD).to_numpy(False)
        word_strings = words.to_numpy(False)
        starts = np.zeros(len(words), np.int64)
        lengths = np.zeros(len(words), np.int32)
        chunks, n_ids = [np.empty(0, ID_DTYPE)], 0
        for mask, encode in (
            (is_alpha, self._encode_spaced),
            (~is_alpha, self._encode_joined),
        ):
            for batch_indices in map(
                np.array, batched(np.flatnonzero(mask).tolist(), WORDS_PER_CALL)
            ):
                ids, lengths[batch_indices] = encode(
                    word_strings[batch_indices].tolist()
                )
                starts[batch_indices] = (
                    n_ids + lengths_to_offsets(lengths[batch_indices])[:-1]
                )
                chunks.append(ids)
                n_ids += len(ids)
        return np.concatenate(chunks)[run_indices(starts, lengths)], lengths

    def _encode_spaced(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-joined words and split on end-of-word tokens, falling back if there is not one per word."""
        ids = np.array(self._ids(" ".join(words)), ID_DTYPE)
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._encode_joined(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, separated by a special token, or individually if any word contains that token."""
        ids = np.array(self._ids(self._separator["content"].join(words)), ID_DTYPE)
        separator_positions = np.flatnonzero(ids == self._separator["id"])
        if len(separator_positions) != len(words) - 1:
            return self._encode_each(words)
        return (
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1, append=len(ids)) - 1,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts]
        return np.fromiter(chain.from_iterable(encoded), ID_DTYPE), np.fromiter(
            map(len, encoded), np.int64
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
