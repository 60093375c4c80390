import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit

from firmrisk.llm.language_model import UnigramModel, score_documents
from firmrisk.llm.lattice import PieceTrie, expected_counts, log_likelihoods
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    split_words,
)

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab"]
LOG_PROBABILITIES = np.log(np.arange(1, 9) / 36)


@pytest.fixture(scope="module")
def model(pieces_path):
    return UnigramModel.from_sentencepiece(pieces_path)


def enumerate_segmentations(text: bytes):
    if not text:
        yield []
    for index, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [index, *rest] for rest in enumerate_segmentations(text[len(piece) :])
            )


def score_whole_text(model: UnigramModel, text: str | None) -> float:
    """Compute the log10 likelihood by running the forward algorithm over the whole document instead of per word."""
    encoded = "".join(f" {word}" for word in split_words(text)).encode()
    scores = dict(zip(model.pieces, model.log_probabilities.tolist()))
    log_alpha = [0.0]
    for end in range(1, len(encoded) + 1):
        starts = [
            start
            for start in range(max(end - 20, 0), end)
            if encoded[start:end] in scores
        ]
        terms = [log_alpha[start] + scores[encoded[start:end]] for start in starts]
        log_alpha.append(
            max(terms) + math.log(sum(math.exp(term - max(terms)) for term in terms))
        )
    return (log_alpha[-1] + model.log_probabilities[-1]) / math.log(10)


def test_forward_backward_matches_sum_over_all_segmentations():
    words = ["a", "abab", "baba", "ababab", "bb"]
    counts = np.array([1, 2, 3, 4, 5])
    actual = np.empty(5)
    actual_counts = np.zeros(8)
    reference_counts = np.zeros(8)
    for indices, arcs in PieceTrie(*PieceTrie.tables(PIECES)).lattices(pa.array(words)):
        actual[indices] = log_likelihoods(arcs, LOG_PROBABILITIES)
        actual_counts += expected_counts(arcs, LOG_PROBABILITIES, counts[indices])
    for word, count, log_likelihood in zip(words, counts, actual, strict=True):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        weights = np.exp([LOG_PROBABILITIES[path].sum() for path in paths])
        assert log_likelihood == pytest.approx(math.log(weights.sum()))
        reference_counts += (
            count
            * weights
            @ [np.bincount(path, minlength=8) for path in paths]
            / weights.sum()
        )
    assert_allclose(actual_counts, reference_counts)


def test_vocabulary_probabilities_sum_to_one_and_preserve_ranking(model):
    scores = dict(zip(model.pieces, model.log_probabilities))
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    assert scores[b" the"] > scores[b" Device"] > scores[b"\xff"]


@pytest.mark.parametrize("all_words_joined", [False, True])
def test_edge_case_document_scores_match_brute_force(
    spark, model, request, all_words_joined
):
    if all_words_joined:
        request.getfixturevalue("many_pieces")
    rows = make_edge_case_rows()
    train_counts = Counter(
        word
        for doc_id, text in rows
        if doc_id not in (4, 9)
        for word in [*split_words(text), None]
    )
    expected = []
    for doc_id, text in rows:
        counts = [train_counts[word] for word in [*split_words(text), None]]
        baseline = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in counts
        )
        exact_fields = (
            doc_id,
            doc_id in (4, 9),
            len(counts),
            sum(map(bool, counts)),
            train_counts.total(),
        )
        expected.append((*exact_fields, baseline, score_whole_text(model, text)))

    actual = score_documents(
        create_documents_df(spark, rows),
        model,
        col("doc_id").isin(4, 9),
        adaptation_steps=0,
    ).collect()
    actual, expected = (
        sorted(results, key=lambda row: repr(row[:5])) for results in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )


def test_adaptation_improves_held_out_scores_without_leakage(spark, model):
    rows = [(doc_id, generate_text(200, doc_id)) for doc_id in range(20)]

    def compute_scores(extra_rows):
        scores_df = score_documents(
            create_documents_df(spark, rows + extra_rows),
            model,
            col("doc_id") >= 18,
            prior_tokens=100,
        )
        return {row.doc_id: row.score for row in scores_df.collect()}

    adapted_scores = compute_scores([])
    assert adapted_scores[19] > 0.6 * score_whole_text(model, rows[19][1])
    assert compute_scores([(20, "w1 zebra " * 500)])[19] == pytest.approx(
        adapted_scores[19], rel=1e-12
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert (
        score_documents(create_documents_df(spark, []), model, lit(False)).collect()
        == []
    )
    [row] = score_documents(
        create_documents_df(spark, [(1, "a b")]), model, lit(True)
    ).collect()
    assert row[2:] == (3, 0, 0, 0.0, pytest.approx(score_whole_text(model, "a b")))
