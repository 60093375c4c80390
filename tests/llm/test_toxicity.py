import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmrisk.llm.corpus import bounded_sample
from firmrisk.llm.segments import max_sum_segment, maximal_segments
from firmrisk.llm.toxicity import Calibration, ToxicityModel
from firmrisk.session import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["grobnak", "Snarfle!", "zibbet,", "GROBNAKS"]


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(60, n)} {TOXIC_WORDS[n % 4] if n % 5 == 0 else ''} {generate_text(60, -n - 999)}",
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (2, 9),
        (None, 1),
        (9_999, 1),
    ]
    return ToxicityModel.fit(
        create_documents_df(spark, rows),
        create_labels_df(spark, labels),
        max_documents=500,
    )


def find_spans_brute_force(scores: list[int], offset: int = 0) -> list[tuple]:
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_span = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *find_spans_brute_force(scores[:start], offset),
        best_span,
        *find_spans_brute_force(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_segment_scans_match_brute_force(scores):
    expected = find_spans_brute_force(scores)
    assert maximal_segments(np.array(scores)) == expected
    assert max_sum_segment(np.array(scores)) == max(
        expected, key=lambda segment: segment[2], default=(0, 0, 0)
    )


def test_clean_text_p_values_are_calibrated_across_lengths():
    rng = np.random.default_rng(0)

    def generate_clean_sample(n_tokens: int) -> dict:
        scores = np.where(
            rng.random(n_tokens) < 0.01, 0.5 + rng.exponential(size=n_tokens), -0.2
        )
        return {
            "toxic": 0,
            "n_tokens": n_tokens,
            "scores": [segment.score for segment in maximal_segments(scores)],
        }

    calibration = Calibration.fit(
        [generate_clean_sample(500) for _ in range(1_000)], significance=0.05
    )
    for n_tokens in (100, 3_000):
        min_p_values = [
            calibration.p_values(
                generate_clean_sample(n_tokens)["scores"], n_tokens
            ).min(initial=1)
            for _ in range(600)
        ]
        assert 0.02 < np.mean(np.array(min_p_values) <= 0.05) < 0.1


def test_detects_all_toxic_passages_in_long_document(spark, model):
    text = f"{generate_text(20_000, 1)} Zibbet snarfle... grobnak {generate_text(20_000, 2)} grobnakish w1 zibbet zibbet"
    [row] = model.score(create_documents_df(spark, [(1, text)])).collect()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (20_000, 20_003),
        (40_003, 40_007),
    ]
    assert row.score > 0.5


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (None, "you snarfle")]
    )
    scores = sorted(row.score for row in model.score(docs_df).collect())
    assert (
        len(scores) == len(make_edge_case_rows()) + 1
        and 0 < scores[0] <= scores[-2] < 0.5 < scores[-1] <= 1
    )
    filtered_df = model.remove(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        make_edge_case_rows()
    )


def test_near_duplicate_toxic_documents_do_not_add_benign_words_to_lexicon(spark):
    rows = [
        (
            n,
            (
                generate_text(80, n)
                if n < 60
                else f"harmless {generate_text(300, 0)} zibbet {n}"
            ),
        )
        for n in range(200)
    ]
    fitted_model = ToxicityModel.fit(
        create_documents_df(spark, rows),
        create_labels_df(spark, [(n, int(n >= 60)) for n in range(200)]),
    )
    assert "harmless" not in fitted_model.lexicon.terms.to_pylist()


def test_model_without_labels_removes_nothing_and_handles_empty_input(spark):
    empty_model = ToxicityModel.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert empty_model.remove(create_documents_df(spark, [(1, "grobnak")])).count() == 1
    assert empty_model.score(create_documents_df(spark, [])).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(5_000, numPartitions=n), "id", 70).collect()
        for n in (1, 5)
    )
    assert len(first) == 70 and sorted(first) == sorted(second)
