"""Read and write a corpus as entropy-coded token ids, with block-level random access.

A dataset is a folder containing `data/*.rans` and a Parquet `manifest`. The manifest is written last
and lists the committed files with their global token offsets. All numbers are little-endian.

    header      HEADER_FORMAT: magic, tokens per block, symbol, document and block counts, CRC-32 of the tables
    symbols     SYMBOL_DTYPE records: the frequency table shared by all blocks in the file
    documents   DOCUMENT_DTYPE records, in ascending order of id
    blocks      BLOCK_DTYPE records: each block's checkpoint, length and two checksums
    words       the encoded block streams; the last block is padded with the most frequent symbol
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from firmrisk.errors import InputError
from firmrisk.llm.batches import binary_array, lengths_to_offsets, slice_text_batches
from firmrisk.llm.corpus import prepare_texts_for_arrow
from firmrisk.llm.rans import LANES, FrequencyTable, decode_blocks, encode_blocks
from firmrisk.llm.task_files import create_folder, open_file, write_file_atomically
from firmrisk.llm.tokenizing import shared_encoder
from firmrisk.operators.ordering import OrderedRows
from firmrisk.session import MAX_CHUNKS, materialize
from firmrisk.sources.files import task_uri

MAGIC = b"TOKRANS1"
HEADER_FORMAT = "<8sIIIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
SYMBOL_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
BLOCK_DTYPE = np.dtype(
    [
        ("checkpoint", "<u8", LANES),
        ("n_words", "<u4"),
        ("words_crc", "<u4"),
        ("ids_crc", "<u4"),
    ]
)
WORD_BYTES = 4
TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 23,
    block_tokens: int = 1 << 14,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    Files roll over once they reach `file_tokens`, and a document never spans files. A null or empty
    text is stored as just `end_id`. Null document ids sort first; rows with duplicate ids are all
    stored, ordered by text hash. Empty input produces an empty manifest.
    """
    if block_tokens < 1 or block_tokens % LANES:
        raise InputError(f"A block must hold a positive multiple of {LANES} tokens.")
    uri = create_folder(docs.sparkSession, f"{folder}/data")
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def iter_file_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        documents, ids = [], []
        for batch in slice_text_batches(batches):
            batch_ids, offsets = get_encoder().encode(batch["text"], end_id)
            documents.append(_document_records(batch["doc_id"], np.diff(offsets)))
            ids.append(batch_ids)
            if sum(map(len, ids)) >= file_tokens:
                yield _drain(documents), _drain(ids)
        if ids:
            yield _drain(documents), _drain(ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, (documents, ids) in enumerate(iter_file_contents(batches)):
            stem = f"part-{partition_id:08d}-{file_index:06d}"
            name = write_file_atomically(
                uri, stem, ".rans", encode_file(documents, ids, block_tokens)
            )
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_documents": [len(documents)],
                    "n_tokens": [len(ids)],
                }
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        prepare_texts_for_arrow(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files_df = materialize(
        sorted_df.mapInArrow(
            write_partition, "file string, n_documents long, n_tokens long"
        )
    )
    offsets_df = OrderedRows.of(files_df, ["file"]).accumulate({"end": "n_tokens"}).rows
    manifest_df = offsets_df.select(
        *files_df.columns, (col("end") - col("n_tokens")).alias("start")
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a dataset into `doc_id`, `start` (global token offset), `n_tokens` and `ids` (32 bits each).

    A corrupt file fails the job with an error that includes the file name.
    """
    uri = task_uri(spark, f"{folder}/data")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(uri, entry["file"]) as stream:
                yield from TokenFile(stream, entry["file"]).batches(entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_df = manifest_df.repartitionByRange(
        min(max(manifest_df.count(), 1), MAX_CHUNKS), "file"
    )
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _document_records(doc_ids: pa.Array, n_tokens: np.ndarray) -> np.ndarray:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(False),
        n_tokens,
    ]
    return np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE)


def _drain(arrays: list[np.ndarray]) -> np.ndarray:
    concatenated = np.concatenate(arrays)
    arrays.clear()
    return concatenated


def encode_file(
    documents: np.ndarray, ids: np.ndarray, block_tokens: int
) -> list[bytes]:
    """Serialize one token file as a list of byte chunks."""
    counts = np.zeros(int(ids.max()) + 1, np.int64)
    for start in range(0, len(ids), TOKENS_PER_BATCH):
        counts += np.bincount(
            ids[start : start + TOKENS_PER_BATCH], minlength=len(counts)
        )
    table = FrequencyTable.of(counts)

    records, streams = [], []
    stride = max(TOKENS_PER_BATCH // block_tokens, 1) * block_tokens
    for start in range(0, len(ids), stride):
        batch_ids = ids[start : start + stride]
        blocks = np.pad(
            batch_ids,
            (0, -len(batch_ids) % block_tokens),
            constant_values=counts.argmax(),
        ).reshape(-1, block_tokens)
        for block, checkpoint, words in zip(
            blocks, *encode_blocks(blocks, table), strict=True
        ):
            records.append(
                (checkpoint, len(words), zlib.crc32(words), zlib.crc32(block))
            )
            streams.append(words.tobytes())

    symbols = np.rec.fromarrays([table.symbols, table.frequencies], dtype=SYMBOL_DTYPE)
    tables = (
        symbols.tobytes()
        + documents.tobytes()
        + np.array(records, BLOCK_DTYPE).tobytes()
    )
    header = struct.pack(
        HEADER_FORMAT,
        MAGIC,
        block_tokens,
        len(symbols),
        len(documents),
        len(records),
        zlib.crc32(tables),
    )
    return [header, tables, *streams]


class TokenFile:
    """A token file reader that loads the metadata tables up front and reads blocks on demand."""

    def __init__(self, stream: pa.NativeFile, name: str):
        self._stream, self._name = stream, name
        header = stream.read_at(HEADER_BYTES, 0)
        self._require(
            len(header) == HEADER_BYTES and header.startswith(MAGIC), "header"
        )
        _, self._block_tokens, n_symbols, n_documents, n_blocks, checksum = (
            struct.unpack(HEADER_FORMAT, header)
        )
        bounds = lengths_to_offsets(
            [
                n_symbols * SYMBOL_DTYPE.itemsize,
                n_documents * DOCUMENT_DTYPE.itemsize,
                n_blocks * BLOCK_DTYPE.itemsize,
            ]
        )
        tables = stream.read_at(min(bounds[-1], stream.size()), HEADER_BYTES)
        self._require(zlib.crc32(tables) == checksum, "tables")

        symbols = np.frombuffer(tables, SYMBOL_DTYPE, n_symbols)
        self._table = FrequencyTable(symbols["id"], symbols["frequency"])
        self._documents = np.frombuffer(tables, DOCUMENT_DTYPE, n_documents, bounds[1])
        self._blocks = np.frombuffer(tables, BLOCK_DTYPE, n_blocks, bounds[2])
        self._block_offsets = (
            HEADER_BYTES
            + bounds[-1]
            + WORD_BYTES * lengths_to_offsets(self._blocks["n_words"])
        )
        self._require(self._block_offsets[-1] == stream.size(), "length")

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the file-relative range `[start, end)`, which must be non-empty."""
        start_block = start // self._block_tokens
        end_block = -(-end // self._block_tokens)
        blocks, (start_byte, end_byte) = (
            self._blocks[start_block:end_block],
            self._block_offsets[[start_block, end_block]],
        )
        words = np.frombuffer(
            self._stream.read_at(end_byte - start_byte, start_byte), "<u4"
        )
        streams = np.split(words, lengths_to_offsets(blocks["n_words"])[1:-1])
        self._require(
            list(map(zlib.crc32, streams)) == blocks["words_crc"].tolist(),
            "coded blocks",
        )
        decoded = decode_blocks(
            blocks["checkpoint"], streams, self._block_tokens, self._table
        )
        self._require(
            list(map(zlib.crc32, decoded)) == blocks["ids_crc"].tolist(),
            "decoded blocks",
        )
        return decoded.ravel()[start - start_block * self._block_tokens :][
            : end - start
        ]

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in record batches sized by token count."""
        offsets = lengths_to_offsets(self._documents["n_tokens"])
        _, batch_starts = np.unique(offsets[:-1] // TOKENS_PER_BATCH, return_index=True)
        for start, end in pairwise([*batch_starts, len(self._documents)]):
            documents = self._documents[start:end]
            bounds = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                    ),
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": binary_array(
                        bounds - bounds[0], self.tokens(bounds[0], bounds[-1])
                    ),
                }
            )

    def _require(self, condition: bool, section: str) -> None:
        if not condition:
            raise InputError(
                f"The token file {self._name} is damaged: its {section} failed the check."
            )
