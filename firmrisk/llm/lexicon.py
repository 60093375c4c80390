"""Learns per-word toxicity log-odds from labelled documents using Dirichlet priors.

A term is a word or its stem, and is counted once per document. A stem's prior is the base rate of the
whole sample (Monroe et al. 2008). A word with a toxic stem uses the stem's posterior as its prior, so
rare inflections need little evidence of their own. Log-odds shrink to zero for insignificant terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    exp,
    get,
    left,
    length,
    lit,
    log,
    when,
)

from firmrisk.functions.columns import collection_literal, stack
from firmrisk.llm.batches import TokenizedTexts, distinct, slice_text_batches
from firmrisk.operators.joins import lookup_join
from firmrisk.session import materialize, row_count

N_FOLDS = 4
VARIANTS = range(N_FOLDS + 1)
STEM_LETTERS, STEM_MARK = 5, "*"
PRIOR_COUNT = 1.0
# A term's log-odds are halved at the log-likelihood ratio that at most CHANCE_TERMS terms reach by
# chance. Words with a toxic stem use the fixed, lower threshold EVIDENCE_UNDER_STEM instead.
CHANCE_TERMS, EVIDENCE_UNDER_STEM = 20, 2.0
MIN_LOG_ODDS = 0.5
MIN_DRIFT = 0.002
LABELS = ("clean", "toxic")
COUNT_COLUMNS = [f"{label}_{fold}" for fold in range(N_FOLDS) for label in LABELS]


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens. The slower steps run only on distinct words."""
    raw_tokens = TokenizedTexts.of(texts)
    lowercased = pc.utf8_lower(raw_tokens.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    normalized = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    return raw_tokens.respelt(
        pc.replace_with_mask(lowercased, has_non_alnum, normalized)
    )


def extract_stems(words: pa.Array) -> pa.Array:
    """Truncate each word to `STEM_LETTERS` characters plus `STEM_MARK`; return null if there is nothing to truncate."""
    stems = pc.utf8_replace_slice(words, STEM_LETTERS, 1 << 30, STEM_MARK)
    return pc.if_else(pc.greater(pc.utf8_length(words), STEM_LETTERS), stems, None)


@dataclass(frozen=True)
class Lexicon:
    """Terms with their log-odds, and a slightly negative `background` score for out-of-vocabulary words."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def token_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Look up each token's score by word, falling back to its stem and then to the background score."""
        word_indices, stem_indices = (
            pc.index_in(terms, self.terms)
            for terms in (words.vocabulary, extract_stems(words.vocabulary))
        )
        return np.append(self.log_odds, self.background)[
            pc.coalesce(word_indices, stem_indices, -1).to_numpy()
        ][words.codes]


def fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit lexicons on `text`, `toxic` and `fold`: one per held-out fold, followed by one on all examples."""
    partial_counts = examples.mapInArrow(
        _count_terms,
        "term string, " + ", ".join(f"{name} int" for name in COUNT_COLUMNS),
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
        )
    )
    terms = counts.select("term", stack(map(_counts_excluding_fold, VARIANTS)))
    is_stem = col("term").endswith(STEM_MARK)
    totals = [(1, 1)] * len(VARIANTS)
    for variant, toxic, clean in (
        terms.filter(~is_stem).groupBy("variant").sum("toxic", "clean").collect()
    ):
        totals[variant] = (1 + toxic, 1 + clean)

    base_rate = get(
        collection_literal(
            [toxic / (toxic + clean) for toxic, clean in totals], "array<double>"
        ),
        "variant",
    )
    llr_threshold = lit(math.log((1 + row_count(counts)) / CHANCE_TERMS))
    stems = terms.filter(is_stem).withColumns(
        {
            "log_odds": _log_odds(base_rate, base_rate, llr_threshold),
            "share": _posterior_toxic_share(base_rate),
        }
    )
    stems = materialize(stems.filter(col("log_odds") >= MIN_LOG_ODDS))
    selected_terms = stems.unionByName(
        _select_informative_words(
            terms.filter(~is_stem), stems, base_rate, llr_threshold
        )
    )

    ranked_terms = selected_terms.orderBy(
        desc(col("toxic") + col("clean")), "term", "variant"
    )
    entries = ranked_terms.limit(len(VARIANTS) * max_terms).toArrow()
    return [
        _build_lexicon(entries.filter(pc.field("variant") == variant), *totals[variant])
        for variant in VARIANTS
    ]


def _counts_excluding_fold(left_out: int) -> dict:
    folds = [fold for fold in range(N_FOLDS) if fold != left_out]
    return {"variant": left_out} | {
        label: sum(col(f"{label}_{fold}") for fold in folds) for label in LABELS
    }


def _select_informative_words(
    words: DataFrame, stems: DataFrame, base_rate: Column, llr_threshold: Column
) -> DataFrame:
    """Select words that indicate toxicity or have a toxic stem. A word's score overrides that of its stem."""
    stem = concat(left("term", lit(STEM_LETTERS)), lit(STEM_MARK))
    stemmed = words.withColumn(
        "stem", when(length("term") > STEM_LETTERS, stem).otherwise(col("term"))
    )
    stem_priors = stems.select("variant", col("term").alias("stem"), "share")
    has_toxic_stem = col("share").isNotNull()
    word_threshold = when(has_toxic_stem, EVIDENCE_UNDER_STEM).otherwise(llr_threshold)
    return (
        lookup_join(stemmed, stem_priors, ["variant", "stem"], "left")
        .withColumn(
            "log_odds",
            _log_odds(base_rate, coalesce("share", base_rate), word_threshold),
        )
        .filter(has_toxic_stem | (col("log_odds") >= MIN_LOG_ODDS))
        .drop("stem")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = tokenize(batch["text"])
        column_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        encoded = pa.concat_arrays(
            [words.vocabulary, extract_stems(words.vocabulary)]
        ).dictionary_encode()
        n_terms = len(encoded.dictionary)
        vocab_term_ids = encoded.indices.fill_null(-1).to_numpy().reshape(2, -1)
        token_term_ids = vocab_term_ids[:, words.codes]
        doc_indices, term_ids = np.divmod(
            distinct((words.owners * n_terms + token_term_ids)[token_term_ids >= 0]),
            max(n_terms, 1),
        )
        counts = np.bincount(
            column_indices[doc_indices] * n_terms + term_ids,
            minlength=len(COUNT_COLUMNS) * n_terms,
        ).astype(np.int32)
        yield pa.record_batch(
            [encoded.dictionary, *counts.reshape(len(COUNT_COLUMNS), n_terms)],
            ["term", *COUNT_COLUMNS],
        )


def _posterior_toxic_share(prior_share: Column) -> Column:
    """Return the posterior mean of the fraction of a term's documents that are toxic."""
    return (col("toxic") + PRIOR_COUNT * prior_share) / (
        col("toxic") + col("clean") + PRIOR_COUNT
    )


def _log_odds(base_rate: Column, prior_share: Column, llr_threshold: Column) -> Column:
    toxic = col("toxic")
    clean = col("clean")
    share = _posterior_toxic_share(prior_share)
    toxic_log_ratio = log(share / base_rate)
    clean_log_ratio = log((1 - share) / (1 - base_rate))
    log_likelihood_ratio = toxic * toxic_log_ratio + clean * clean_log_ratio
    return (toxic_log_ratio - clean_log_ratio) / (
        1 + exp(llr_threshold - log_likelihood_ratio)
    )


def _build_lexicon(entries: pa.Table, n_toxic: int, n_clean: int) -> Lexicon:
    """Build a lexicon whose background is the log-odds of all other words, capped to give clean text negative drift."""
    log_odds, toxic, clean = (
        entries[name].to_numpy() for name in ("log_odds", "toxic", "clean")
    )
    is_toxic_term = log_odds >= MIN_LOG_ODDS
    is_toxic_word = is_toxic_term & ~pc.ends_with(entries["term"], STEM_MARK).to_numpy()
    other_log_odds = math.log1p(-toxic[is_toxic_word].sum() / n_toxic) - math.log1p(
        -clean[is_toxic_word].sum() / n_clean
    )
    background = min(
        other_log_odds,
        -2 * (clean * log_odds)[is_toxic_term].sum() / n_clean,
        -MIN_DRIFT,
    )
    return Lexicon(
        entries["term"].combine_chunks(),
        np.where(is_toxic_term, log_odds, background),
        float(background),
    )
