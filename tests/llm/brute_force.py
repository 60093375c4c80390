"""Brute-force reference implementations of the corpus operators."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.llm.corpora import split_words


def find_jaccard_components(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    """Return (id, shingle count, minimum id in the connected component, degree) for each row."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(rows):
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)

    components = [{index} for index in range(len(rows))]
    degrees = Counter()
    for (i, j), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if overlap >= Fraction(threshold) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees.update([i, j])
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    min_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[index]), min_ids[index], degrees[index])
        for index, row in enumerate(rows)
    ]


def find_nearest_vectors(
    rows: list[tuple], query_ids: list[int], k: int
) -> dict[int, list[tuple]]:
    """Return the top-k (id, inner product) pairs for each query, breaking ties by ascending id."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], float)
    nearest = {}
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_k = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        nearest[query_id] = list(
            zip(ids[top_k].tolist(), scores[top_k].tolist(), strict=True)
        )
    return nearest
