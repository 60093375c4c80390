"""Static range asymmetric numeral systems (rANS, Duda 2013) with interleaved states (Giesen 2014).

Symbol `i` of a block is coded by state `i % LANES`, and all states of a block share one stream of
32-bit words. Blocks share only the frequency table, so coding is vectorized across blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from firmrisk.llm.batches import lengths_to_offsets

LANES = 32
WORD_BITS = 32
# Between symbols, each state is normalized to [STATE_LOWER_BOUND, STATE_LOWER_BOUND << WORD_BITS).
STATE_LOWER_BOUND = 1 << 31


@dataclass(frozen=True)
class FrequencyTable:
    """Observed symbols in ascending order, with positive frequencies that sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts, indexed by symbol, so that every observed symbol has a frequency of at least 1."""
        symbols = np.flatnonzero(counts)
        n_slots = 1 << max(16, len(symbols).bit_length() + 4)
        frequencies = 1 + counts[symbols] * (n_slots - len(symbols)) // counts.sum()
        frequencies[frequencies.argmax()] += n_slots - frequencies.sum()
        return cls(symbols.astype("<u4"), frequencies.astype("<u4"))

    @property
    def scale_bits(self) -> int:
        """The base-2 logarithm of the total frequency."""
        return int(self.frequencies.sum()).bit_length() - 1

    def by_symbol(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the frequencies and exclusive cumulative frequencies, indexed by symbol."""
        freqs, cumulative_freqs = np.zeros((2, int(self.symbols[-1]) + 1), np.uint64)
        freqs[self.symbols] = self.frequencies
        cumulative_freqs[self.symbols] = lengths_to_offsets(self.frequencies)[:-1]
        return freqs, cumulative_freqs


def encode_blocks(
    blocks: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Encode the rows of `blocks`, whose width must be a multiple of `LANES`.

    Returns each block's checkpoint (the initial decoder states) and its stream of encoded words.
    """
    freqs, cumulative_freqs = table.by_symbol()
    scale_bits = table.scale_bits
    interleaved = blocks.reshape(len(blocks), -1, LANES)
    states = np.full((len(blocks), LANES), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(interleaved.shape, "<u4")
    emitted = np.empty(interleaved.shape, bool)
    for step in reversed(range(interleaved.shape[1])):
        symbols = interleaved[:, step].astype(np.intp)
        symbol_freqs = freqs.take(symbols)
        needs_renorm = states >> (63 - scale_bits) >= symbol_freqs
        words[:, step], emitted[:, step] = states, needs_renorm
        states >>= needs_renorm * np.uint64(WORD_BITS)
        quotient, remainder = np.divmod(states, symbol_freqs)
        states = (quotient << scale_bits) + remainder + cumulative_freqs.take(symbols)
    return states, [
        block.ravel().compress(mask.ravel())
        for block, mask in zip(words, emitted, strict=True)
    ]


def decode_blocks(
    checkpoints: np.ndarray,
    streams: list[np.ndarray],
    width: int,
    table: FrequencyTable,
) -> np.ndarray:
    """Decode any subset of the blocks produced by `encode_blocks`, each containing `width` symbols."""
    freqs, cumulative_freqs = table.by_symbol()
    slot_to_symbol = np.repeat(table.symbols, table.frequencies)
    scale_bits = table.scale_bits
    words = np.concatenate(streams)
    cursors = lengths_to_offsets(np.array([len(stream) for stream in streams]))[:-1]
    states = checkpoints.astype(np.uint64).ravel()
    decoded = np.empty((len(streams), width // LANES, LANES), "<u4")
    for step in range(decoded.shape[1]):
        slots = states & ((1 << scale_bits) - 1)
        symbols = slot_to_symbol.take(slots.view(np.int64)).astype(np.intp)
        decoded[:, step] = symbols.reshape(-1, LANES)
        states = (
            freqs.take(symbols) * (states >> scale_bits)
            + slots
            - cumulative_freqs.take(symbols)
        )

        renorm_indices = np.flatnonzero(states < STATE_LOWER_BOUND)
        block_indices = renorm_indices // LANES
        n_read = np.bincount(block_indices, minlength=len(streams))
        cursors += n_read
        read_offsets = (cursors - n_read.cumsum()).take(block_indices) + np.arange(
            len(renorm_indices)
        )
        states[renorm_indices] = states.take(renorm_indices) << WORD_BITS | words.take(
            read_offsets
        )
    return decoded.reshape(len(streams), width)
