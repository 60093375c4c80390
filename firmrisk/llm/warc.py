"""Read and write web pages as a deduplicated WARC 1.1 archive with a globally sorted capture index.

An archive is a folder with `warc/*.warc.gz`, one gzip member per record, and a Parquet `index`.
The index is written last and serves as the manifest of committed files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from firmrisk.errors import InputError
from firmrisk.llm.capture_index import (
    BLOCK_SCHEMA,
    URL_PUNCTUATION,
    parse_index_blocks,
    format_index_line,
    merge_runs,
    encode_run_blocks,
)
from firmrisk.llm.task_files import create_folder, open_file, write_file_atomically
from firmrisk.operators.joins import lookup_join, salted_join
from firmrisk.session import MAX_CHUNKS, materialize
from firmrisk.sources.files import task_uri

# WARC and HTTP format constants.
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GZIP_WINDOW = 31

GZIP_LEVEL = 3
READ_BYTES = 8 << 20
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "position": pa.int64(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
    fan_in: int = 256,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new folder, and index the records.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id
    is stored as a response and the others as revisits of it. Null html becomes an empty payload, a
    null URL is left blank, and a missing `captured_at` defaults to the Unix epoch. A page without an id
    is always a response, and duplicate rows produce duplicate records. Empty input produces an empty index.
    """
    uri = create_folder(pages.sparkSession, f"{folder}/warc")
    capture_time = lit(None) if captured_at is None else captured_at.cast("timestamp")
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(capture_time.cast("long"), lit(0)).alias("seconds"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("sha1", unhex(F.sha1("payload")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_number, first_row in enumerate(rows):
            index_lines = _write_file(
                uri,
                f"part-{partition_id:08d}-{file_number:06d}",
                chain([first_row], rows),
                file_bytes,
            )
            yield encode_run_blocks(
                partition_id << 32 | file_number, sorted(index_lines)
            )

    joined_df = lookup_join(
        captures, _find_original_captures(captures, min_revisit_bytes), ["sha1"], "left"
    )
    sorted_runs = materialize(
        joined_df.mapInArrow(write_partition, from_arrow_schema(BLOCK_SCHEMA))
    )
    parse_index_blocks(merge_runs(sorted_runs, fan_in)).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all captures and their record locations. Sorting by `position` orders each `url_key` chronologically."""
    return spark.read.parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, captures: DataFrame | None = None
) -> DataFrame:
    """Read and verify the records for the index rows in `captures`, or for the whole index by default.

    `payload_bytes` and `payload_digest` describe the full payload. A revisit has a null `payload`, and
    `refers_to` is the page that stores it. A corrupt record fails the job, reporting its file and offset.
    """
    uri = task_uri(spark, f"{folder}/warc")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (filename, _), range_entries in groupby(
            entries, itemgetter("filename", "stretch")
        ):
            with open_file(uri, filename) as stream:
                yield pa.RecordBatch.from_pylist(
                    _read_records(stream, list(range_entries)), RECORD_SCHEMA
                )

    index_df = (read_index(spark, folder) if captures is None else captures).select(
        "filename", "offset", "length", "url_key", "timestamp", "position"
    )
    [(n_bytes,)] = index_df.agg(F.sum("length")).collect()
    return (
        index_df.withColumn("stretch", floor(col("offset") / READ_BYTES))
        .repartitionByRange(
            min(1 + (n_bytes or 0) // READ_BYTES, MAX_CHUNKS), "filename", "offset"
        )
        .sortWithinPartitions("filename", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for all records of an archive, resolving each revisit's payload."""
    records = materialize(
        records.select(
            "page_id", "url", "refers_to", col("payload").cast("string").alias("html")
        )
    )
    responses = records.where(isnull("refers_to"))
    revisits = records.where(isnotnull("refers_to"))
    originals = responses.select(
        col("page_id").alias("refers_to"), "html"
    ).dropDuplicates(["refers_to"])
    return responses.unionByName(
        salted_join(revisits.drop("html"), originals, ["refers_to"])
    ).drop("refers_to")


def _find_original_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the capture to store as the original for each payload shared by multiple pages."""
    eligible_df = captures.where(
        col("page_id").isNotNull() & (octet_length("payload") >= min_bytes)
    )
    original = struct(
        *[col(name).alias(f"original_{name}") for name in ("page_id", "url", "seconds")]
    )
    grouped_df = eligible_df.groupBy("sha1").agg(
        F.max(original).alias("original"), F.min("page_id").alias("smallest")
    )
    duplicated_df = grouped_df.where(col("smallest") < col("original.original_page_id"))
    return materialize(duplicated_df.select("sha1", "original.*"))


def _write_file(
    uri: str, stem: str, captures: Iterator[dict], file_bytes: int
) -> list[str]:
    """Write captures until the file size reaches `file_bytes`, and return their index lines."""
    entries = []

    def iter_gzip_members() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            headers, block = _build_record(capture)
            header_text = "".join(
                f"{name}: {value}\r\n"
                for name, value in headers.items()
                if value is not None
            )
            member = zlib.compress(
                f"WARC/1.1\r\n{header_text}\r\n".encode() + block + BLANK_LINE,
                GZIP_LEVEL,
                GZIP_WINDOW,
            )
            fields = {
                "page_id": capture["page_id"],
                "record_type": headers["WARC-Type"],
                "digest": headers["WARC-Payload-Digest"],
                "offset": offset,
                "length": len(member),
            }
            entries.append(
                (capture["url"], re.sub(r"\D", "", headers["WARC-Date"]), fields)
            )
            yield member
            offset += len(member)
            if offset >= file_bytes:
                return

    filename = write_file_atomically(uri, stem, ".warc.gz", iter_gzip_members())
    return [
        format_index_line(url, timestamp, {**fields, "filename": filename})
        for url, timestamp, fields in entries
    ]


def _build_record(capture: dict) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a capture."""
    page_id = capture["page_id"]
    original_id = capture["original_page_id"]
    digest = _format_digest(capture["sha1"])
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    block = HTTP_HEADER_TEMPLATE % len(capture["payload"]) + (
        b"" if is_revisit else capture["payload"]
    )
    record_id, target_uri, date = _record_identity(
        page_id, capture["url"], capture["seconds"], digest
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if is_revisit:
        original = _record_identity(
            original_id, capture["original_url"], capture["original_seconds"], digest
        )
        headers |= zip(
            ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"),
            original,
            strict=True,
        )
        headers |= {"WARC-Profile": REVISIT_PROFILE, "Refers-To-Page-ID": original_id}
    return (
        headers
        | {
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
        block,
    )


def _record_identity(
    page_id: int | None, url: str | None, epoch_seconds: int, digest: str
) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. The values are deterministic across tasks."""
    target_uri = quote(url or "", URL_PUNCTUATION)
    date = datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {page_id} {digest}').urn}>",
        target_uri,
        date,
    )


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _read_records(stream: pa.NativeFile, entries: list[dict]) -> list[dict]:
    """Parse nearby records from a single range read. `entries` must be sorted by offset."""
    start = entries[0]["offset"]
    content = stream.read_at(
        entries[-1]["offset"] + entries[-1]["length"] - start, start
    )
    records = []
    for entry in entries:
        offset = entry["offset"] - start
        try:
            records.append(
                entry
                | _parse_record(
                    zlib.decompress(
                        content[offset : offset + entry["length"]], GZIP_WINDOW
                    )
                )
            )
        except (zlib.error, ValueError, KeyError) as error:
            raise InputError(
                f"The record at byte {entry['offset']} of {entry['filename']} is damaged."
            ) from error
    return records


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    is_revisit = headers["WARC-Type"] == "revisit"
    if (
        not is_revisit
        and _format_digest(hashlib.sha1(payload).digest())
        != headers["WARC-Payload-Digest"]
    ):
        raise ValueError("The payload does not match its digest.")
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"] or None,
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
