"""Build a web archive index with one CDXJ line per capture, sorted by URL key and timestamp via external merge.

Each archive file has a locally sorted run of lines, stored as compressed blocks. A merge pass combines
up to `fan_in` runs into one. It range-partitions their key space, sends each block to every range it
overlaps, and merges each range with a loser tree, decompressing one block per run at a time. Lines are
never re-sorted, and because they are unique, even the captures of a single URL can be split across tasks.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from firmrisk.errors import InputError
from firmrisk.functions.columns import sort_key
from firmrisk.operators.ordering import OrderedRows, RangeBounds
from firmrisk.session import materialize, chunk_count

BLOCK_LINES = 256
BLOCK_SCHEMA = pa.schema(
    {
        "run": pa.int64(),
        "first": pa.string(),
        "last": pa.string(),
        "n_lines": pa.int64(),
        "lines": pa.binary(),
    }
)
INDEX_FIELDS_SCHEMA = "page_id long, record_type string, digest string, filename string, offset long, length long"
DEFAULT_PORTS = {"http": 80, "https": 443}
URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style key such as `com,example)/a?x=1`, or "-" if it is null or empty.

    Case, scheme, a leading `www.`, the default port, query parameter order, a trailing slash and the
    fragment are ignored. If the URL cannot be parsed, its normalized text is used as the key.
    """
    normalized = quote((url or "").strip(), URL_PUNCTUATION).lower()
    try:
        parts = urlsplit(normalized)
        host, port = parts.hostname, parts.port
    except ValueError:
        return normalized
    if not host:
        return normalized or "-"
    labels = re.sub(r"^www\d*\.", "", host.strip(".")).split(".")
    authority = ",".join(reversed(labels)) + (
        "" if port in (None, DEFAULT_PORTS.get(parts.scheme)) else f":{port}"
    )
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{authority}){parts.path.rstrip('/') or '/'}{query}"


def format_index_line(url: str | None, timestamp: str, fields: dict) -> str:
    """Format an ASCII CDXJ line that sorts by URL key, then by 14-digit timestamp."""
    return f"{url_key(url)} {timestamp} {json.dumps(fields)}"


def encode_run_blocks(run_id: int, sorted_lines: Iterable[str]) -> pa.RecordBatch:
    """Encode sorted lines as compressed blocks tagged with `run_id`."""
    blocks = [
        (
            run_id,
            lines[0],
            lines[-1],
            len(lines),
            zlib.compress("\n".join(lines).encode(), 1),
        )
        for lines in batched(sorted_lines, BLOCK_LINES)
    ]
    return pa.RecordBatch.from_pylist(
        [dict(zip(BLOCK_SCHEMA.names, block, strict=True)) for block in blocks],
        BLOCK_SCHEMA,
    )


def merge_runs(blocks: DataFrame, fan_in: int = 256) -> DataFrame:
    """Merge the materialized blocks of any number of sorted runs into the blocks of a single run."""
    if fan_in < 2:
        raise InputError("A merge needs a fan-in of at least 2.")
    [(n_runs, n_lines)] = blocks.agg(count_distinct("run"), F.sum("n_lines")).collect()
    while n_runs > 1:
        n_runs = -(-n_runs // fan_in)
        blocks = materialize(
            _merge_pass(
                blocks, n_runs, chunk_count(blocks.sparkSession, n_lines, cost=4)
            )
        )
    return blocks


def _merge_pass(blocks: DataFrame, n_output_runs: int, n_ranges: int) -> DataFrame:
    blocks = blocks.withColumn("merged", pmod(xxhash64("run"), lit(n_output_runs)))
    ranges = RangeBounds.of(blocks, ["merged", "first"], n_ranges=n_ranges)
    bounds = [
        (-1, ""),
        *[(bound["k0"], bound["k1"]) for bound in ranges.cuts],
        (n_output_runs, ""),
    ]

    def merge_range(
        key: tuple[pa.Scalar, pa.Scalar], range_blocks: pa.Table
    ) -> pa.Table:
        run_id, range_id = key[0].as_py(), key[1].as_py()

        def iter_lines_in_range(run: list[dict]) -> Iterator[str]:
            for block in run:
                lines = _decompress_lines(block["lines"])
                lo, hi = (
                    bisect_left(lines, bound, key=lambda line: (run_id, line))
                    for bound in bounds[range_id:][:2]
                )
                yield from lines[lo:hi]

        sorted_blocks = sorted(range_blocks.to_pylist(), key=itemgetter("run", "first"))
        runs = [
            iter_lines_in_range(list(run))
            for _, run in groupby(sorted_blocks, itemgetter("run"))
        ]
        return pa.table(encode_run_blocks(run_id, loser_tree_merge(runs)))

    with_ranges = replace(ranges, key=sort_key(["merged", "last"])).assign(
        ranges.assign(blocks, "low"), "high"
    )
    exploded = with_ranges.select(
        "merged",
        "run",
        "first",
        "lines",
        explode(sequence("low", "high")).alias("range"),
    )
    grouped = exploded.repartition(n_ranges, "merged", "range").groupBy(
        "merged", "range"
    )
    return grouped.applyInArrow(merge_range, from_arrow_schema(BLOCK_SCHEMA))


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per level of a tournament tree (Knuth, volume 3, 5.4.1)."""
    if not runs:
        return
    n_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def parse_index_blocks(merged_blocks: DataFrame) -> DataFrame:
    """Parse the materialized blocks of a single run into rows.

    Each row has a zero-based `position`, `url_key`, `timestamp` and the fields in `INDEX_FIELDS_SCHEMA`.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            lines = _decompress_lines(block["lines"])
            yield pa.record_batch(
                {
                    "position": range(block["end"] - len(lines), block["end"]),
                    "line": lines,
                }
            )

    with_offsets = (
        OrderedRows.of(merged_blocks, ["first"]).accumulate({"end": "n_lines"}).rows
    )
    lines = with_offsets.select("end", "lines").mapInArrow(
        decode_blocks, "position long, line string"
    )
    parts = split("line", " ", 3)
    fields = [
        parts[0].alias("url_key"),
        parts[1].alias("timestamp"),
        from_json(parts[2], INDEX_FIELDS_SCHEMA).alias("fields"),
    ]
    return lines.select("position", *fields).select(
        "position", "url_key", "timestamp", "fields.*"
    )


def _decompress_lines(block: bytes) -> list[str]:
    return zlib.decompress(block).decode().split("\n")
