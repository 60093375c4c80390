"""Detect toxic passages as maximal-scoring segments of a document's token log-odds.

In clean text of `n` tokens, about `rate * n * exp(-decay * s)` segments reach a score `s` (Karlin and
Altschul 1990), so the top score follows an extreme-value distribution. This gives each passage a p-value
adjusted for document length. A document's evidence sums the surprisal of its top passage and all other
significant passages, and logistic regression maps it to a probability. Both the distribution and the
regression are fitted on out-of-fold lexicon scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod
from pyspark.sql.pandas.types import from_arrow_type

from firmrisk.llm.batches import slice_text_batches
from firmrisk.llm.corpus import bounded_sample, prepare_texts_for_arrow
from firmrisk.llm.lexicon import MIN_LOG_ODDS, N_FOLDS, Lexicon, fit_lexicons, tokenize
from firmrisk.llm.segments import Segment, maximal_segments
from firmrisk.llm.shingles import Shingles
from firmrisk.operators.joins import broadcast_if_small
from firmrisk.session import materialize

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "p_value": pa.float64(),
    }
)
PREDICTION_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(PASSAGE_TYPE)})
# Mean (intercept, slope) and precision of the Gaussian prior on the logistic regression coefficients.
PRIOR_CURVE, PRIOR_PRECISION = (-3.0, 2.0), 0.3
DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Calibration:
    """Maps segment scores to p-values, and p-values to the probability that a document is toxic."""

    rate: float
    decay: float
    significance: float
    curve: tuple[float, float] = PRIOR_CURVE

    @classmethod
    def fit(cls, scored_docs: list[dict], significance: float) -> Calibration:
        """Fit on `toxic`, `n_tokens` and segment `scores`. A pseudocount handles clean text with no segments."""
        clean_docs = [document for document in scored_docs if not document["toxic"]]
        excesses = [1.0] + [
            score - MIN_LOG_ODDS
            for document in clean_docs
            for score in document["scores"]
        ]
        n_tokens = 1 + sum(document["n_tokens"] for document in clean_docs)
        tail = cls(
            len(excesses) / n_tokens,
            len(excesses) / sum(sorted(excesses)),
            significance,
        )
        evidence = [
            tail.evidence(tail.p_values(document["scores"], document["n_tokens"]))
            for document in scored_docs
        ]
        labels = [document["toxic"] for document in scored_docs]
        return replace(
            tail, curve=_fit_logistic_regression(np.array(evidence), np.array(labels))
        )

    def p_values(self, scores: list[float], n_tokens: int) -> np.ndarray:
        """Return, for each score, the probability that a clean document of this length has a segment reaching it."""
        expected = (
            self.rate
            * n_tokens
            * np.exp(-self.decay * (np.array(scores) - MIN_LOG_ODDS))
        )
        return np.maximum(-np.expm1(-expected), np.finfo(float).tiny)

    def evidence(self, p_values: np.ndarray) -> float:
        """Return `log1p` of the total surprisal of the significant segments, or of the top segment if none qualify."""
        significant = p_values[p_values <= self.significance]
        return float(
            np.log1p(
                -np.log(
                    significant if len(significant) else p_values.min(initial=1)
                ).sum()
            )
        )

    def probability(self, p_values: np.ndarray) -> float:
        """Return the probability that a document is toxic, given its segment p-values."""
        intercept, slope = self.curve
        return float(_sigmoid(intercept + slope * self.evidence(p_values)))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier that scores texts using only their words.

    Null or empty texts have no passages and get the lowest score. Identical texts get identical scores.
    Every row is scored, including those with null or duplicate ids. Empty input gives empty output.
    """

    lexicon: Lexicon
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 200_000,
        max_terms: int = 100_000,
        significance: float = 0.05,
    ) -> ToxicityModel:
        """Fit a lexicon of about `max_terms` terms on up to `max_documents` documents with a `toxic` label of 0 or 1.

        Other labels and null ids are ignored, and conflicting labels resolve to toxic. Duplicates and
        near-duplicates count roughly once. Unless both classes are present, the model detects no passages.
        """
        train_df = _sample_training_examples(docs, labels, max_documents)
        *fold_lexicons, lexicon = fit_lexicons(train_df, max_terms)

        def score_out_of_fold(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                for fold, fold_lexicon in enumerate(fold_lexicons):
                    held_out = batch.filter(pc.equal(batch["fold"], fold))
                    n_tokens, segments_by_doc = _find_segments(
                        held_out["text"], fold_lexicon
                    )
                    scores = pa.array(
                        [
                            [segment.score for segment in segments]
                            for segments in segments_by_doc
                        ],
                        pa.list_(pa.float64()),
                    )
                    yield pa.record_batch(
                        {
                            "toxic": held_out["toxic"],
                            "n_tokens": n_tokens,
                            "scores": scores,
                        }
                    )

        scored_docs = train_df.mapInArrow(
            score_out_of_fold, "toxic int, n_tokens long, scores array<double>"
        ).toArrow()
        return cls(lexicon, Calibration.fit(scored_docs.to_pylist(), significance))

    def verdict(self, text: Column) -> Column:
        """Return a struct column with a `score` from 0 to 1 and the significant `passages` as token ranges."""
        lexicon = self.lexicon
        calibration = self.calibration

        @arrow_udf(from_arrow_type(PREDICTION_TYPE))
        def predict(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches(
                [pa.record_batch({"text": texts.fill_null("")})]
            )
            predictions = (
                _score_texts(batch["text"], lexicon, calibration) for batch in batches
            )
            return pa.array(list(chain.from_iterable(predictions)), PREDICTION_TYPE)

        return predict(text.cast("string"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `passages` for every row."""
        return docs.select(
            "doc_id", self.verdict(docs["text"]).alias("verdict")
        ).select("doc_id", "verdict.*")

    def remove(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below `threshold`, preserving all columns. Requires no shuffle."""
        return docs.where(self.verdict(docs["text"])["score"] < threshold)


def _score_texts(
    texts: pa.Array, lexicon: Lexicon, calibration: Calibration
) -> Iterator[dict]:
    for n_tokens, segments in zip(*_find_segments(texts, lexicon), strict=True):
        p_values = calibration.p_values(
            [segment.score for segment in segments], n_tokens
        )
        passages = [
            (*segment, p)
            for segment, p in zip(segments, p_values, strict=True)
            if p <= calibration.significance
        ]
        yield {"score": calibration.probability(p_values), "passages": passages}


def _find_segments(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, list[list[Segment]]]:
    """Return the token count and maximal segments of each text."""
    words = tokenize(texts)
    scores = lexicon.token_scores(words)
    return words.lengths, [
        maximal_segments(scores[start:end]) for start, end in pairwise(words.offsets)
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return `text`, `toxic` and `fold` for a bounded sample, deduplicated by MinHash signature and label."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles = Shingles.of(batch["text"], DEDUP_SHINGLE_WORDS)
            hashes = shingles.hashes().view(np.int64)
            signatures = [
                hashes[start:end].min() if end > start else 0
                for start, end in pairwise(shingles.offsets)
            ]
            yield batch.drop_columns("text").append_column(
                "signature", pa.array(signatures, pa.int64())
            )

    texts_df = prepare_texts_for_arrow(docs)
    valid_labels_df = labels.where(col("toxic").try_cast("int").isin(0, 1)).join(
        texts_df, "doc_id", "left_semi"
    )
    doc_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
    )
    sample_df = texts_df.join(
        broadcast_if_small(bounded_sample(doc_labels_df, "doc_id", max_documents)),
        "doc_id",
    )
    deduplicated_df = materialize(
        sample_df.mapInArrow(
            compute_signatures, "doc_id long, toxic int, signature long"
        )
        .groupBy("signature", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            "doc_id", "toxic", pmod(F.hash("signature"), lit(N_FOLDS)).alias("fold")
        )
    )
    return texts_df.join(broadcast_if_small(deduplicated_df), "doc_id").drop("doc_id")


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with a Gaussian prior, using a fixed Hessian bound to prevent overshooting."""
    design = np.column_stack([np.ones(len(evidence)), evidence])
    coef = np.array(PRIOR_CURVE)
    inv_hessian_bound = np.linalg.inv(
        design.T @ design / 4 + PRIOR_PRECISION * np.eye(2)
    )
    for _ in range(500):
        coef += inv_hessian_bound @ (
            design.T @ (labels - _sigmoid(design @ coef))
            - PRIOR_PRECISION * (coef - PRIOR_CURVE)
        )
    return float(coef[0]), max(float(coef[1]), 0.0)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
