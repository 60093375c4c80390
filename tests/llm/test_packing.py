from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from firmrisk.errors import InputError
from firmrisk.llm import packing
from firmrisk.llm.corpus import resolve_vocabulary_path
from firmrisk.llm.tokenizing import Encoder, WordIndex
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\u0301",
    "Σ",
    "İ",
    "'s",
    "'",
    *"aBJÉ7.,\u030c",
    "<|startoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_library(request):
    path = resolve_vocabulary_path(request.param)
    return Encoder(Path(path).read_text(), cached_words=20), Tokenizer.from_file(path)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts), end_id=1)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_latin_letter_pairs_match_reference_tokenizer(encoder_and_library):
    encoder, tokenizer = encoder_and_library
    letters = [letter for letter in map(chr, range(256)) if letter.isalpha()]
    text = " ".join(
        first + second for first in letters for second in ["", "7", *letters]
    )
    ids, _ = encoder.encode(pa.array([text]), end_id=1)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("word_hash", [hash, len])
@settings(deadline=None)
@given(batches=st.lists(st.lists(st.text("abé", max_size=3), unique=True)))
def test_word_index_handles_hash_collisions(word_hash, batches):
    index = WordIndex(word_hash)
    for words in batches:
        word_ids = index.add(pa.array(words, pa.string()))
        assert index.words.take(word_ids).to_pylist() == words
        assert word_hash is len or len(index.words.unique()) == len(index.words)
        index.keep(np.arange(len(index.words))[::-2])


@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_assigns_each_chunk_to_fullest_sequence_with_capacity(case):
    window, lengths = case
    used = defaultdict(int)
    for length, sequence_id, offset in zip(
        lengths, *packing.best_fit(lengths, window), strict=True
    ):
        assert (
            offset
            == max(
                (size for size in used.values() if size + length <= window), default=0
            )
            == used[sequence_id]
        )
        used[sequence_id] += length


def test_best_fit_rejects_oversized_chunk():
    with pytest.raises(InputError, match="does not fit"):
        packing.best_fit([9], 8)


def test_every_token_is_packed_exactly_once(spark, tokenizer_path, many_pieces):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n % 50, n)) for n in range(200)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks_df = packing.split_documents(
        create_documents_df(spark, rows), tokenizer_path, window=256, end_id=1
    )
    packed = packing.assign_sequences(
        chunks_df.withColumns({"offset": lit("old"), "serial": lit(0)}), 256
    ).collect()

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        ]
    assert sort_rows(
        (row.doc_id, row.start, row.doc_tokens, row.ids) for row in packed
    ) == sort_rows(expected)

    used = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == used[row.sequence_id] and 4 * row.length == len(row.ids)
        used[row.sequence_id] += row.length
    assert max(used.values()) <= 256 and sum(used.values()) > 0.97 * 256 * len(used)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer_path):
    docs_df = create_documents_df(spark, [(1, "a " * 10), (2, "a " * 7), (3, "a")])
    packed_df = packing.pack_documents(
        docs_df, tokenizer_path, window=16, end_id=1, pad_id=9
    )
    sequences = packed_df.orderBy("n_tokens").collect()
    [token_id] = (
        Tokenizer.from_file(tokenizer_path).encode("a", add_special_tokens=False).ids
    )
    assert [
        (row.doc_ids, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ] == [
        ([2], [0], [token_id] * 7 + [1]),
        ([1, 3], [0, 11], [token_id] * 10 + [1, token_id, 1, 9, 9, 9]),
    ]


def test_handles_empty_input(spark, tokenizer_path):
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), tokenizer_path, window=16, end_id=1
        ).collect()
        == []
    )
