"""Task-local step of the Jaccard join, which compares one bounded block of sets against another."""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from firmrisk.llm.batches import lengths_to_offsets

MAX_MEMBERSHIP_CELLS = 1 << 25


@dataclass
class TrieNode:
    """A path-compressed trie node, with the tokens on its incoming edge and pruning bounds for its subtree."""

    edge: np.ndarray
    longest_rest: int
    smallest_set: int
    stored_set: int | None
    children: list[TrieNode] = field(default_factory=list)


def find_similar_pairs(
    sets: list[np.ndarray],
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return all (build, probe) pairs of distinct indices into `sets` with Jaccard similarity at least `threshold`.

    Each set is an array sorted in ascending order. A token unique to one set counts towards its size
    but is omitted from its trie path, so near-duplicates share long prefixes and pruning happens early.
    """
    pairs = [np.empty((0, 2), np.int64)]
    if not len(build_ids):
        return pairs[0]
    sizes = np.array([len(tokens) for tokens in sets])
    _, codes, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    ranks = np.cumsum(is_shared) - 1
    n_shared = int(is_shared.sum())
    paths = [
        ranks[set_codes[is_shared[set_codes]]]
        for set_codes in np.split(codes, lengths_to_offsets(sizes)[1:-1])
    ]

    root = build_trie(paths, sizes, build_ids)
    batch_size = max(MAX_MEMBERSHIP_CELLS // max(n_shared, 1), 1)
    for start in range(0, len(probe_ids), batch_size):
        pairs += _traverse(
            root,
            paths,
            sizes,
            probe_ids[start : start + batch_size],
            n_shared,
            threshold,
        )
    return np.concatenate(pairs)


def build_trie(
    paths: list[np.ndarray], sizes: np.ndarray, build_ids: np.ndarray
) -> TrieNode:
    """Build a trie of the paths at `build_ids`. Once sorted, each subtree is a range of paths with a common prefix."""
    order = np.array(
        sorted(build_ids, key=lambda index: paths[index].astype(">u4").tobytes())
    )
    lengths = np.array([len(paths[index]) for index in order])
    prefix_lengths = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(order)
        ],
        np.int64,
    )

    roots: list[TrieNode] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        is_leaf = high - low == 1
        depth = lengths[low] if is_leaf else prefix_lengths[low : high - 1].min()
        node = TrieNode(
            edge=paths[order[low]][parent_depth:depth],
            longest_rest=lengths[low:high].max() - depth,
            smallest_set=sizes[order[low:high]].min(),
            stored_set=order[low] if is_leaf else None,
        )
        siblings.append(node)
        if not is_leaf:
            split_points = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
            )
            stack += [
                (node.children, start, end, depth)
                for start, end in pairwise([low, *split_points, high])
            ]
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def _traverse(
    root: TrieNode,
    paths: list[np.ndarray],
    sizes: np.ndarray,
    probe_ids: np.ndarray,
    n_tokens: int,
    threshold: Fraction,
) -> list[np.ndarray]:
    """Traverse the trie with all probes at once, computing each edge's overlap once for its whole subtree.

    A probe is pruned from a subtree when its current overlap plus the maximum possible remaining
    overlap cannot meet the threshold. No tokens remain at a leaf, so the bound is exact there.
    """
    lengths = np.array([len(paths[probe_id]) for probe_id in probe_ids])
    probe_indices = np.repeat(np.arange(len(probe_ids)), lengths)
    tokens = np.concatenate([paths[probe_id] for probe_id in probe_ids])
    has_token = np.zeros((n_tokens, len(probe_ids)), bool)
    has_token[tokens, probe_indices] = True
    sorted_keys = probe_indices * n_tokens + tokens
    path_ends = np.cumsum(lengths)
    probe_sizes = sizes[probe_ids]
    numerator, denominator = threshold.as_integer_ratio()

    pairs = []
    stack = [(root, np.arange(len(probe_ids)), np.zeros_like(lengths), lengths)]
    while stack:
        node, active, overlap, n_remaining = stack.pop()
        if len(node.edge):
            overlap = overlap + has_token[node.edge].sum(axis=0, dtype=np.int32)[active]
            n_remaining = path_ends[active] - np.searchsorted(
                sorted_keys, active * n_tokens + node.edge[-1], "right"
            )
        max_overlap = overlap + np.minimum(n_remaining, node.longest_rest)
        is_candidate = (numerator + denominator) * max_overlap >= numerator * (
            probe_sizes[active] + node.smallest_set
        )
        if not is_candidate.any():
            continue
        if node.stored_set is None:
            candidate_state = (
                active[is_candidate],
                overlap[is_candidate],
                n_remaining[is_candidate],
            )
            stack += [(child, *candidate_state) for child in node.children]
        else:
            matches = probe_ids[active[is_candidate]]
            matches = matches[matches != node.stored_set]
            pairs.append(
                np.column_stack([np.full(len(matches), node.stored_set), matches])
            )
    return pairs
