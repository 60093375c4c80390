import base64
import gzip
import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds

from firmrisk.errors import InputError
from firmrisk.llm import warc
from firmrisk.llm.capture_index import loser_tree_merge, url_key
from firmrisk.session import create_small_dataframe
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

# Synthetic pages; the last URL attempts header injection.
PAGES = [
    (1, "http://a.example/x", "<p>same</p>"),
    (5, "http://a.example/y", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://a.example/z", "<p>same</p>"),
    (6, "http://b.example/", None),
    (7, "http://b.example/", ""),
    (8, "http://[broken", f"é\r\n\r\nWARC/1.1\r\n{generate_text(100_000, 0)}"),
    (9, "http://c.example/\r\nWARC-Type: revisit", "alone"),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).coalesce(3)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "dépôt 100%"
    warc.write_archive(create_pages_df(spark, PAGES), str(archive_dir))
    return archive_dir


@given(st.lists(st.lists(st.text("abc", max_size=3)), max_size=11))
def test_loser_tree_merge_matches_full_sort(runs):
    assert list(loser_tree_merge([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://www.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://blog.example.com:8080", "com,example,blog:8080)/"),
        ("http://example.com/a b/é", "com,example)/a%20b/%c3%a9"),
        ("not a url", "not%20a%20url"),
        (None, "-"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_duplicate_payloads_become_revisits_of_largest_page_id(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = {1: 5, 3: 5, 6: 7}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                "revisit" if original_id else "response",
                original_id,
                len(payload),
                digest,
            )
        )
    records_df = warc.read_archive(spark, str(archive))
    actual_df = records_df.select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_round_trip_preserves_pages(spark, archive):
    restored_df = warc.restore_pages(warc.read_archive(spark, str(archive))).select(
        "page_id", "html"
    )
    assert sort_rows(restored_df.collect()) == sort_rows(
        (page_id, html or "") for page_id, _, html in PAGES
    )


def test_output_files_follow_warc_format(archive):
    content, headers = (
        b"".join(
            gzip.decompress(path.read_bytes())
            for path in archive.glob("warc/*.warc.gz")
        ),
        [],
    )
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[length : length + 4] == b"\r\n\r\n"
        )
        headers, content = [*headers, header], content[length + 4 :]
    record_ids, referenced_ids = (
        set(re.findall(name + rb": (\S+)", b" ".join(headers)))
        for name in (b"Record-ID", b"Refers-To")
    )
    assert (
        len(headers) == len(PAGES)
        and len(referenced_ids) == 2
        and referenced_ids < record_ids
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.write_archive(
        create_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes=1
    )
    revisits = (
        warc.read_index(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .collect()
    )
    assert sorted(row.page_id for row in revisits) == [1, 3, 3]


def test_multi_pass_merge_sorts_index_by_url_key_and_timestamp(
    spark, tmp_path, many_pieces
):
    rows = [
        (i, f"http://h{i % 3 and i % 41}.example/", f"page {i}") for i in range(900)
    ]
    captured_at = timestamp_seconds(col("page_id") * 7919 % 900)
    warc.write_archive(
        create_pages_df(spark, rows),
        str(tmp_path),
        captured_at=captured_at,
        file_bytes=20_000,
        fan_in=3,
    )
    index = warc.read_index(spark, str(tmp_path)).orderBy("position").collect()
    assert len({row.filename for row in index}) > 9
    assert [row.position for row in index] == list(range(900))
    expected = sorted(rows, key=lambda row: (url_key(row[1]), row[0] * 7919 % 900))
    assert [row.page_id for row in index] == [page_id for page_id, _, _ in expected]
    assert index[0].timestamp == "19700101000000"


def test_corrupt_record_raises_error(spark, tmp_path):
    warc.write_archive(create_pages_df(spark, PAGES[:1]), str(tmp_path))
    [path] = tmp_path.glob("warc/*.warc.gz")
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_accepts_empty_input_and_rejects_non_empty_output_directory(
    spark, tmp_path, archive
):
    warc.write_archive(create_pages_df(spark, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="not empty"):
        warc.write_archive(create_pages_df(spark, []), str(archive))
