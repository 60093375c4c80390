"""Best-fit decreasing packing of documents into training sequences (Ding et al. 2024).

Only documents longer than the context window are split, into full windows plus a remainder. The
pieces are hash-partitioned into groups of bounded size, so all groups have a similar length
distribution, and each group is packed independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmrisk.errors import InputError
from firmrisk.functions.columns import quoted
from firmrisk.llm.batches import binary_array, run_indices, slice_text_batches
from firmrisk.llm.corpus import prepare_texts_for_arrow
from firmrisk.llm.tokenizing import ID_DTYPE, shared_encoder
from firmrisk.session import materialize, chunk_count, row_count, task_rows

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PACKING_ORDER = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
    ("serial", "ascending"),
]


def split_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the ids into pieces of at most `window` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers). A
    null or empty text produces one piece containing only `end_id`. Each row is a separate document,
    even if its id is null or duplicated. Empty input returns no pieces.
    """
    if window < 1:
        raise InputError("The window must hold at least one token.")
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            starts = window * run_indices(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(piece_offsets, ids),
                }
            )

    return prepare_texts_for_arrow(docs).mapInArrow(encode_and_split, PIECE_SCHEMA)


def assign_sequences(pieces: DataFrame, window: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `doc_id`, `start` and a `length` from 1 to `window`.

    Only lengths and sort keys are shuffled to the packing tasks; the other columns are joined back.
    Existing `sequence_id` and `offset` columns are replaced. Ties in length are broken by `doc_id`
    and `start`. Sequence ids are unique but may have gaps.
    """
    piece_struct = struct(*map(quoted, pieces.drop("sequence_id", "offset").columns))
    indexed_pieces = materialize(
        pieces.select(
            piece_struct.alias("piece"), monotonically_increasing_id().alias("serial")
        )
    )
    n_partitions = chunk_count(pieces.sparkSession, row_count(indexed_pieces))
    n_groups = max(
        n_partitions,
        math.ceil(row_count(indexed_pieces) / task_rows(pieces.sparkSession)),
    )

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by(PACKING_ORDER)
        sequences, offsets = best_fit(group["length"].to_pylist(), window)
        sequence_ids = np.array(sequences, np.int64) * n_groups + key[0].as_py()
        return pa.table(
            {"serial": group["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_pieces.select("serial", "piece.doc_id", "piece.start", "piece.length")
        .withColumn("group", pmod(xxhash64("serial"), lit(n_groups)))
        .repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "serial long, sequence_id long, offset long")
    )
    return indexed_pieces.join(assignments, "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into sequences with `sequence_id`, `n_tokens`, `offsets`, `doc_ids` and `ids`.

    `ids` is padded to `window`, unless the number of tokens is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * ID_DTYPE.itemsize
    )
    padded_ids = rpad(
        ids, n_bytes.cast("int"), lit(pad_id.to_bytes(ID_DTYPE.itemsize, "little"))
    )
    layout_columns = [
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    ]
    return sequences.select(
        "sequence_id", "n_tokens", *layout_columns, padded_ids.alias("ids")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int, pad_id: int = 0
) -> DataFrame:
    """Pack texts into padded sequences using `split_documents`, `assign_sequences` and `assemble_sequences`."""
    assigned_pieces = assign_sequences(
        split_documents(docs, tokenizer_path, window, end_id), window
    )
    return assemble_sequences(assigned_pieces, window, pad_id)


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Assign each length in order to the fullest open sequence that fits it; return sequence ids and offsets."""
    open_sequences = OpenSequences(window)
    n_sequences = 0
    sequences, offsets = [], []
    for length in lengths:
        if not length or not 0 < length <= window:
            raise InputError(
                f"A piece of length {length} does not fit a window of {window}."
            )
        capacity = open_sequences.tightest(length)
        if capacity is None:
            sequence = n_sequences
            capacity = window
            n_sequences = n_sequences + 1
        else:
            sequence = open_sequences.take(capacity)
        sequences.append(sequence)
        offsets.append(window - capacity)
        if capacity > length:
            open_sequences.put(capacity - length, sequence)
    return sequences, offsets


class OpenSequences:
    """A segment tree of open sequences by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, window: int):
        self._n_leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None if no open sequence has enough."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._n_leaves

    def put(self, capacity: int, sequence: int) -> None:
        """Add an open sequence with the given remaining capacity."""
        self._by_room[capacity].append(sequence)
        self._refresh(capacity)

    def take(self, capacity: int) -> int:
        """Remove and return a sequence with exactly the given remaining capacity."""
        sequence = self._by_room[capacity].pop()
        self._refresh(capacity)
        return sequence

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        max_capacity = capacity if self._by_room[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            max_capacity = max(max_capacity, self._largest[node ^ 1])
            node //= 2
