import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmrisk.errors import InputError
from firmrisk.llm.components import connected_components, local_components
from firmrisk.llm.jaccard_join import JaccardJoin
from firmrisk.llm.prefix_tree import find_similar_pairs
from firmrisk.session import create_small_dataframe
from tests.llm.brute_force import find_jaccard_components
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"e{rng.randrange(30)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Return rows with a large cluster near the threshold, a transitive chain, small-vocabulary texts and a shared passage."""
    texts = [
        apply_random_edits(generate_text(90, 0), seed % 4, seed) for seed in range(120)
    ]
    texts += [
        " ".join(generate_text(400, 1).split()[4 * step :][:100]) for step in range(40)
    ]
    texts += [generate_text(3 + seed % 20, seed, n_distinct=3) for seed in range(80)]
    texts += [
        f"{generate_text(60, 2)} {generate_text(seed, seed)}" for seed in range(40)
    ]
    texts.append(apply_random_edits(generate_text(30_000, seed=5), 50, 0))
    return [
        *zip(
            random.Random(0).sample(range(100, 1_000), len(texts)), texts, strict=True
        ),
        *make_edge_case_rows(),
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.fractions("1/10", 1, max_denominator=10),
)
def test_prefix_tree_matches_all_pairs_comparison(sets, threshold):
    indexed = np.arange(0, len(sets), 2)
    probes = np.arange(len(sets))
    actual = find_similar_pairs(
        [np.array(sorted(tokens)) for tokens in sets], indexed, probes, threshold
    )
    expected = [
        [i, j]
        for i in indexed
        for j in probes
        if i != j
        and Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j])) >= threshold
    ]
    assert sorted(actual.tolist()) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(99, leaf) for leaf in range(50, 99)]]
    expected = [0] * 40 + list(range(40, 50)) + [50] * 50
    assert local_components(100, np.array(edges)).tolist() == expected
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def test_edge_counts_are_exact_across_many_blocks(spark, many_pieces):
    rows = make_near_duplicate_rows()
    join = JaccardJoin(3, 0.9, block_tokens=8_000, sketch_bits=14)
    actual = join.components(
        create_documents_df(spark, rows), count_links=True
    ).collect()
    assert sort_rows(actual) == sort_rows(find_jaccard_components(rows, 3, "0.9"))


def test_pruning_resolved_sets_preserves_components(spark):
    rows = make_near_duplicate_rows()
    join = JaccardJoin(5, 0.8, block_tokens=2_000, sketch_bits=12)
    actual = join.components(create_documents_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        row[:3] for row in find_jaccard_components(rows, 5, "0.8")
    )


def test_large_near_duplicate_cluster_is_indexed_once_and_deduplicated(spark):
    duplicates = [(100 + i, f"{generate_text(200, 0)} copy{i}") for i in range(400)]
    docs_df = create_documents_df(spark, duplicates + make_edge_case_rows())
    with mock.patch.object(
        JaccardJoin, "_compare", autospec=True, side_effect=JaccardJoin._compare
    ) as compare_spy:
        deduplicated_df = JaccardJoin(block_tokens=10_000, sketch_bits=14).deduplicate(
            docs_df
        )
    is_indexed_duplicate = "is_stored AND size BETWEEN 190 AND 200"
    first_count, *later_counts = [
        call.args[1].filter(is_indexed_duplicate).count()
        for call in compare_spy.call_args_list
    ]
    assert first_count == len(duplicates) and not any(later_counts)
    assert deduplicated_df.columns == docs_df.columns
    expected = [None, -(1 << 62), 1, 2, 3, 4, 5, 6, 7, 9, 100, 1 << 62]
    assert [
        row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()
    ] == expected


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert (
        JaccardJoin(sketch_bits=12).components(create_documents_df(spark, [])).collect()
        == []
    )
    with pytest.raises(InputError, match="threshold"):
        JaccardJoin(threshold=0)
