import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, xxhash64

from firmrisk.llm.decontamination import (
    FINGERPRINT_BITS,
    Decontaminator,
    SimHash,
    join_within_radius,
)
from firmrisk.session import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_benchmark_words(item_id: int, n_words: int) -> list[str]:
    """Return the words of a synthetic benchmark item."""
    return [f"q{item_id}x{position}" for position in range(n_words)]


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def surround_with_text(words: list[str], n_before: int, n_after: int = 30) -> str:
    return " ".join([generate_text(n_before, 1), *words, generate_text(n_after, 2)])


@pytest.mark.parametrize("n_words", [1, 2, 7, 1_500])
def test_simhash_fingerprint_matches_bitwise_majority(spark, n_words):
    hashes_df = spark.range(n_words).select(xxhash64("id").alias("hash"))
    simhash = SimHash.for_words(2 * n_words)
    votes = [F.sum(vote) for vote in simhash.votes(col("hash"))]
    [(actual, values)] = hashes_df.agg(
        simhash.fingerprint(votes, lit(n_words)), collect_list("hash")
    ).collect()
    majority_bits = [
        2 * sum(value >> bit & 1 for value in values) > n_words
        for bit in range(FINGERPRINT_BITS)
    ]
    assert actual == sum(is_set << bit for bit, is_set in enumerate(majority_bits))


@pytest.mark.parametrize("radius", [3, 14])
def test_join_finds_exactly_the_pairs_within_hamming_radius(spark, radius):
    rng = random.Random(0)
    items = [(item, 9, rng.getrandbits(FINGERPRINT_BITS)) for item in range(10)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(FINGERPRINT_BITS), i % 18))
        for i in range(3_000)
    ]
    windows = [
        (i, 9 + (i % 7 == 0), rng.choice(items)[2] ^ mask)
        for i, mask in enumerate(flip_masks)
    ]
    inputs = {"window": windows, "item": items}
    dfs = [
        create_small_dataframe(spark, rows, f"{name} long, size int, fingerprint long")
        for name, rows in inputs.items()
    ]
    expected = [
        (window, item, (window_fingerprint ^ item_fingerprint).bit_count())
        for window, size, window_fingerprint in windows
        for item, _, item_fingerprint in items
        if size == 9 and (window_fingerprint ^ item_fingerprint).bit_count() <= radius
    ]
    assert (
        collect_sorted_rows(
            join_within_radius(*dfs, radius).select("window", "item", "distance")
        )
        == expected
    )


@pytest.mark.parametrize("nothing_broadcast", [False, True])
def test_flags_only_contaminated_documents(spark, request, nothing_broadcast):
    if nothing_broadcast:
        request.getfixturevalue("many_pieces")
    short = make_benchmark_words(1, 12)
    long = make_benchmark_words(2, 80)
    items = [
        (1, " ".join(short)),
        (1, " ".join(short)),
        (None, " ".join(long)),
        (3, "one two"),
        (4, None),
        (5, ""),
    ]
    contaminated = [
        (101, surround_with_text(short, 0)),
        (102, surround_with_text(short, 79, n_after=0)),
        (103, surround_with_text([f"{word.upper()},\n" for word in short], 20_000)),
        (104, surround_with_text([*long[:40], "changed", *long[41:]], 150)),
        (105, surround_with_text([*short, "and", *long, *short], 3)),
        (None, " ".join(short)),
        (None, " ".join(short)),
    ]
    clean = [
        (201, surround_with_text(long[:40], 10)),
        (202, surround_with_text(sorted(long), 10)),
        *make_edge_case_rows(),
    ]
    matches_df = Decontaminator().find(
        create_documents_df(spark, contaminated + clean),
        create_benchmark_df(spark, items),
    )
    assert sort_rows(matches_df.drop("distance").collect()) == sort_rows(
        [
            (101, 1, 1.0, 0, 12),
            (102, 1, 1.0, 79, 12),
            (103, 1, 1.0, 20_000, 12),
            (104, None, 71 / 81, 150, 80),
            (105, 1, 1.0, 3, 12),
            (105, None, 1.0, 16, 80),
            (None, 1, 1.0, 0, 12),
        ]
    )


def test_shared_benchmark_boilerplate_is_not_contamination(spark):
    boilerplate = make_benchmark_words(0, 50)
    items = [
        (item_id, " ".join(boilerplate + make_benchmark_words(item_id, 3)))
        for item_id in range(1, 26)
    ]
    rows = [
        (1, surround_with_text(boilerplate, 5)),
        (None, surround_with_text(items[3][1].split(), 5)),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    clean_df = Decontaminator().remove(docs_df, create_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        rows[:1] + rows[2:]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, " ".join(make_benchmark_words(1, 12)))]
    assert (
        Decontaminator()
        .find(create_documents_df(spark, []), create_benchmark_df(spark, rows))
        .collect()
        == []
    )
    assert (
        Decontaminator()
        .remove(create_documents_df(spark, rows), create_benchmark_df(spark, []))
        .count()
        == 1
    )
