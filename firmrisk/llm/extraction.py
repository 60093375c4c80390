"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth 2009).

Each word gets a positive score: the probability that words in its context are content. Each tag gets
a negative score: the logarithm of that probability. A linear scan finds the maximum-sum segment.
The probabilities are estimated from pages that label their content with an `article` or `main`
element, then applied to all pages, whether or not they have one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from firmrisk.llm.batches import slice_text_batches
from firmrisk.llm.corpus import bounded_sample
from firmrisk.llm.html_tokens import CONTAINER_TAGS, LANDMARK_TAGS, Token, tokenize_page
from firmrisk.llm.segments import max_sum_segment

# Used to estimate word counts for writing systems without spaces.
CHARACTERS_PER_WORD = 8
# Prior probability that a word or tag is content, keyed by feature kind ("furniture" means boilerplate).
PRIOR_SHARES = {"furniture": 0.01, "link": 0.2, "a": 0.5, "li": 0.5} | dict.fromkeys(
    CONTAINER_TAGS, 0.05
)
DEFAULT_PRIOR_SHARE = 0.9


@dataclass(frozen=True)
class ContentExtractor:
    """Extracts main text using feature counts inside and outside labelled content, falling back to priors."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame, max_pages: int = 20_000) -> ContentExtractor:
        """Fit feature counts on the labelled pages in a sample of at most `max_pages` pages."""

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            feature_counts = Counter()
            for batch in slice_text_batches(batches, "html"):
                for html in batch["html"].to_pylist():
                    feature_counts.update(
                        _count_labelled_features(list(tokenize_page(html)))
                    )
            if feature_counts:
                features, labels = zip(*feature_counts, strict=True)
                yield pa.record_batch(
                    {
                        "feature": features,
                        "inside": labels,
                        "n": list(feature_counts.values()),
                    }
                )

        sample = bounded_sample(_normalize_pages(pages), "page_id", max_pages).select(
            "html"
        )
        label_sums = [
            F.sum(col("n") * (col("inside") == label).cast("int"))
            for label in (True, False)
        ]
        partial_counts = sample.mapInArrow(
            count_features, "feature string, inside boolean, n long"
        )
        rows = partial_counts.groupBy("feature").agg(*label_sums).collect()
        return cls(
            {feature: (n_inside, n_outside) for feature, n_inside, n_outside in rows}
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `url`, the main `text` and its `n_chars` for every row, including null or duplicate ids.

        The highest-scoring segment is expanded to block boundaries, and any boilerplate within it,
        such as an ad between two paragraphs, is removed. Whitespace is collapsed within each block,
        and blocks are joined with newlines. Ties go to the earliest segment. Null, empty or
        boilerplate-only HTML produces empty text, and an empty input produces no rows.
        """
        counts = self.counts

        def extract_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_weight = cache(partial(feature_weight, counts))
            for batch in slice_text_batches(batches, "html"):
                texts = []
                for html in batch["html"].to_pylist():
                    tokens = list(tokenize_page(html))
                    segment = max_sum_segment(
                        np.array(
                            [
                                get_weight(token.feature) * _token_weight(token)
                                for token in tokens
                            ]
                        )
                    )
                    texts.append(_render_text(tokens, segment.start, segment.end))
                yield batch.drop_columns("html").append_column(
                    "text", pa.array(texts, pa.string())
                )

        extracted = _normalize_pages(pages).mapInArrow(
            extract_batches, "page_id long, url string, text string"
        )
        return extracted.withColumn("n_chars", length("text").cast("long"))


def feature_weight(counts: Mapping[str, tuple[int, int]], feature: str) -> float:
    """Score a word or tag. Landmark tags are penalized by the odds against content, to discourage crossing them."""
    if not feature:
        return 0.0
    token_type, kind, _ = feature.split()
    n_inside, n_outside = counts.get(feature, (0, 0))
    content_prob = (n_inside + PRIOR_SHARES.get(kind, DEFAULT_PRIOR_SHARE)) / (
        n_inside + n_outside + 1
    )
    if token_type == "word":
        return content_prob
    return 1 - 1 / content_prob if kind in LANDMARK_TAGS else math.log(content_prob)


def _normalize_pages(pages: DataFrame) -> DataFrame:
    html = coalesce(col("html").cast("string"), lit(""))
    return pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html.alias("html")
    )


def _token_weight(token: Token) -> int:
    if token.text is None:
        return 1
    words = token.text.split()
    return max(len(words), sum(map(len, words)) // CHARACTERS_PER_WORD)


def _count_labelled_features(tokens: list[Token]) -> Counter[tuple[str, bool]]:
    """Count each feature inside and outside the page's `article` element, falling back to `main`."""
    landmark = next(
        (
            name
            for name in LANDMARK_TAGS
            if any(name in token.landmarks for token in tokens)
        ),
        None,
    )
    feature_counts = Counter()
    for token in tokens if landmark else []:
        is_boilerplate_text = token.is_furniture and token.text is not None
        feature_counts[
            token.feature, landmark in token.landmarks and not is_boilerplate_text
        ] += _token_weight(token)
    return feature_counts


def _render_text(tokens: list[Token], start: int, end: int) -> str:
    while start > 0 and not tokens[start - 1].is_break:
        start -= 1
    while end < len(tokens) and not tokens[end].is_break:
        end += 1
    blocks = (
        " ".join(
            "".join(
                token.text for token in block if token.text and not token.is_furniture
            ).split()
        )
        for _, block in groupby(tokens[start:end], lambda token: token.is_break)
    )
    return "\n".join(filter(None, blocks))
