"""Exact Jaccard similarity self-join of documents on their word n-grams, using prefix trees.

1. Convert texts to shingle sets sorted in one global order, and deduplicate identical sets.
2. Apply prefix filtering: similar sets must share many of their first, rarest tokens. Each set is
   indexed in a *home* bucket keyed by its most frequent prefix token. It also *probes* higher-ranked
   buckets that may hold similar sets, so each candidate pair is compared exactly once and
   near-duplicates are rarely replicated.
3. Shuffle only the texts of sets that have candidates. Each bucket's members are indexed in tries of
   bounded size, which the other sets probe (see `prefix_tree`).
4. Emit one edge per set from each task rather than all pairs, then compute connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from firmrisk.errors import InputError
from firmrisk.llm.batches import list_array, lengths_to_offsets, slice_text_batches
from firmrisk.llm.components import connected_components, local_components
from firmrisk.llm.corpus import document_key, prepare_texts_for_arrow
from firmrisk.llm.prefix_tree import find_similar_pairs
from firmrisk.llm.shingles import ShingleOrder
from firmrisk.operators.joins import broadcast_if_small, lookup_join, salted_join
from firmrisk.operators.ordering import RangeBounds
from firmrisk.session import materialize, row_count

# Extend the prefix that guarantees one shared token by this factor, plus this many extra tokens.
# Similar sets must then share far more prefix tokens than chance or a common passage would produce.
PREFIX_STRETCH, PREFIX_EXTRA = Fraction(5, 4), 3
# Fixed per-set overhead in tokens, which bounds the number of sets in a block.
TOKENS_PER_SET = 256
MATCH_SCHEMA = "home long, node long, root long, n_links long, settled boolean"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `shingle_words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    `shingle_words` words forms a single shingle. Null, empty or blank text has no shingles and never
    matches. Each row is a separate document, even if its id is null or duplicated. An empty input
    produces no rows.

    `block_tokens` limits the size of each trie, and `sketch_bits` (at least 12) sizes the frequency
    sketch used for the global order. Neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_tokens: int = 1 << 18
    sketch_bits: int = 22

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InputError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        `count_links` adds `n_links`, the number of other rows each row matches. This requires
        comparing all pairs, even in very large near-duplicate clusters. Without it, pairs already
        known to be connected are skipped, so the work stays linear in the cluster size.
        """
        link_count_cols = (
            [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
        )
        component_id = coalesce("leader.doc_id", "key.doc_id").alias("component_id")
        memberships = self._classify(docs, count_links)
        return memberships.select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            component_id,
            *link_count_cols,
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, choosing the smallest id and preserving all columns."""
        clustered = self._classify(docs, count_links=False).filter(
            col("leader").isNotNull()
        )
        keep_flags = materialize(
            clustered.select(
                "key", (col("key") == col("leader")).alias("leads")
            ).distinct()
        )
        keyed_docs = docs.select(document_key(docs), struct("*").alias("row"))
        representatives = (
            lookup_join(keyed_docs, keep_flags, ["key"])
            .filter("leads")
            .dropDuplicates(["key"])
        )
        return (
            lookup_join(keyed_docs, keep_flags, ["key"], "left_anti")
            .select("row.*")
            .union(representatives.select("row.*"))
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _prefix_share(self) -> Fraction:
        return PREFIX_STRETCH * (1 - self._fraction)

    def _classify(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's `key` and `size`, plus its representative (`leader`) and `n_links` if it has matches."""
        texts = prepare_texts_for_arrow(docs, document_key(docs)).drop("doc_id")
        shingle_order = ShingleOrder.fit(texts, self.shingle_words, self.sketch_bits)
        order_bc = docs.sparkSession.sparkContext.broadcast(vars(shingle_order))
        summaries = materialize(self._summaries(texts, order_bc))
        sets = materialize(
            summaries.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min("key").alias("key"),
                count("*").alias("copies"),
                first("prefix").alias("prefix"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        assignments = materialize(self._in_blocks(materialize(self._seats(sets))))
        candidate_sets = materialize(
            sets.join(assignments, "node", "left_semi").select("key", "node", "copies")
        )
        candidate_texts = materialize(
            lookup_join(texts, candidate_sets, ["key"]).drop("key")
        ).dropDuplicates(["node"])

        if count_links:
            matches = self._compare(assignments, candidate_texts, order_bc)
        else:
            matches = self._compare(
                assignments, candidate_texts, order_bc, first_block_only=True
            )
            if row_count(
                remaining := materialize(_remaining_assignments(assignments, matches))
            ):
                matches = matches.union(
                    self._compare(self._in_blocks(remaining), candidate_texts, order_bc)
                )
        return lookup_join(
            summaries.drop("prefix"),
            materialize(_component_representatives(sets, matches)),
            ["digest"],
            "left",
        )

    def _summaries(self, texts: DataFrame, order_bc: Broadcast) -> DataFrame:
        """Compute the size, digest and prefix of each text's shingle set."""
        prefix_ratio = self._prefix_share

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                sets = ShingleOrder(**order_bc.value).sets(batch["text"])
                prefixes = [
                    tokens[: ceil(prefix_ratio * len(tokens)) + PREFIX_EXTRA]
                    for tokens in sets
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "size": list(map(len, sets)),
                        "digest": list(map(xxh3_128_digest, sets)),
                        "prefix": list_array(
                            lengths_to_offsets(list(map(len, prefixes))),
                            np.concatenate(prefixes),
                        ),
                    }
                )

        key_type = texts.schema["key"].dataType.simpleString()
        return texts.mapInArrow(
            summarize_batches,
            f"key {key_type}, size long, digest binary, prefix array<long>",
        )

    def _fewest_shared(self, other_size: Column) -> Column:
        """Return the minimum number of prefix tokens a set must share with a similar set of `other_size`.

        This is their minimum total overlap, minus the larger set's suffix length and a rounding tolerance.
        """
        size = col("size")
        threshold = float(self._fraction)
        other_size = least(greatest(other_size, size * threshold), size / threshold)
        suffix_length = (
            float(1 - self._prefix_share) * greatest(size, other_size) - PREFIX_EXTRA
        )
        return (
            (size + other_size) * (threshold / (1 + threshold))
            - greatest(suffix_length, lit(0))
            - 1e-3
        )

    def _seats(self, sets: DataFrame) -> DataFrame:
        """Assign each set to its home bucket (`is_stored`) and to every bucket where it may match (`may_link`)."""
        node_window = Window.partitionBy("node")
        postings = materialize(
            _shared_postings(
                sets.select("node", "size", explode("prefix").alias("token"))
            )
            .withColumn(
                "own_home", F.max(struct("popularity", "token")).over(node_window)
            )
            .withColumn("n_shared", count("*").over(node_window))
            .filter(col("n_shared") >= self._fewest_shared(lit(0)))
            .select("token", "node", "size", "own_home")
        )
        bucket_stats = postings.groupBy("token", col("own_home").alias("home")).agg(
            count("*").alias("n_members"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )

        numerator, denominator = self._fraction.as_integer_ratio()
        size = col("size")
        min_size = col("smallest")
        max_size = col("largest")
        is_home_bucket = col("home") == col("own_home")
        passes_size_filter = (size * denominator >= min_size * numerator) & (
            max_size * denominator >= size * numerator
        )
        has_candidate = passes_size_filter & (
            col("n_members") > is_home_bucket.cast("int")
        )
        min_overlap = F.min(
            when(
                has_candidate,
                least(self._fewest_shared(min_size), self._fewest_shared(max_size)),
            )
        )
        return (
            salted_join(postings, bucket_stats, ["token"])
            .filter(is_home_bucket | (has_candidate & (col("home") > col("own_home"))))
            .groupBy(
                col("home.token").alias("home"),
                "node",
                "size",
                is_home_bucket.alias("is_stored"),
            )
            .agg(
                (count_if(has_candidate) >= coalesce(min_overlap, lit(1))).alias(
                    "may_link"
                )
            )
            .filter(col("is_stored") | col("may_link"))
        )

    def _in_blocks(self, assignments: DataFrame) -> DataFrame:
        """Hash-partition each bucket that has candidates into blocks, numbering indexed blocks before probe blocks."""
        token_cost = col("size") + TOKENS_PER_SET
        is_stored = col("is_stored")

        def count_blocks(condition: Column) -> Column:
            return least(
                F.ceil(F.sum(token_cost * condition.cast("int")) / self.block_tokens),
                count_if(condition),
            )

        buckets = assignments.groupBy("home").agg(
            count_blocks(is_stored).alias("n_stored"),
            count_blocks(~is_stored).alias("n_visiting"),
            F.max("may_link").alias("used"),
        )
        node_hash = xxhash64("node")
        block = when(is_stored, pmod(node_hash, "n_stored")).otherwise(
            col("n_stored") + pmod(node_hash, "n_visiting")
        )
        return lookup_join(
            assignments, materialize(buckets.filter("used").drop("used")), ["home"]
        ).withColumn("block", block)

    def _compare(
        self,
        assignments: DataFrame,
        texts: DataFrame,
        order_bc: Broadcast,
        first_block_only: bool = False,
    ) -> DataFrame:
        """Compare each block against every trie in its bucket, or only the first trie if `first_block_only`."""
        block = col("block")
        other_block = col("other")
        threshold = self._fraction
        n_tries = lit(1) if first_block_only else col("n_stored")
        n_block_pairs = when(
            block < n_tries, col("n_stored") + col("n_visiting")
        ).otherwise(n_tries)

        def compare_block_pair(
            key: tuple[pa.Scalar, ...], block_pair: pa.Table
        ) -> pa.Table:
            block_pair = block_pair.sort_by("node")
            sets = ShingleOrder(**order_bc.value).sets(
                block_pair["text"].combine_chunks()
            )
            return _compare_blocks(block_pair, sets, threshold, first_block_only)

        return materialize(
            assignments.join(texts, "node")
            .withColumn("other", explode(sequence(lit(0), n_block_pairs - 1)))
            .withColumns(
                {
                    "trie": least(block, other_block),
                    "other": greatest(block, other_block),
                }
            )
            .select("home", "trie", "other", "block", "node", "copies", "text")
            .groupBy("home", "trie", "other")
            .applyInArrow(compare_block_pair, MATCH_SCHEMA)
        )


def _shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose `token` occurs in multiple sets and add its frequency as `popularity`, in one shuffle.

    Hot tokens, frequent enough to fill a task, need no exact count and bypass the shuffle to avoid skew.
    """
    is_hot = col("token").isin(*RangeBounds.of(postings, ["token"]).frequent_values())
    counted_postings = postings.filter(~is_hot).withColumn(
        "popularity", count("*").over(Window.partitionBy("token"))
    )
    hot_postings = postings.filter(is_hot).withColumn(
        "popularity", lit(row_count(postings))
    )
    return counted_postings.filter(col("popularity") > 1).union(hot_postings)


def _compare_blocks(
    block_pair: pa.Table,
    sets: list[np.ndarray],
    threshold: Fraction,
    force_self_join: bool,
) -> pa.Table:
    """Compare a block against a trie and return one row per matched set, with the smallest node connected to it.

    With `force_self_join`, the trie is also compared with itself so that all its tasks choose the same
    anchor, its highest-degree set. Sets connected to the anchor are marked `settled`.
    """
    nodes = block_pair["node"].to_numpy()
    copies = block_pair["copies"].to_numpy()
    in_trie = block_pair["block"].to_numpy() == block_pair["trie"].to_numpy()
    is_probe = ~in_trie | in_trie.all() | force_self_join
    pairs = find_similar_pairs(
        sets, np.flatnonzero(in_trie), np.flatnonzero(is_probe), threshold
    )
    pairs = pairs[~in_trie[pairs[:, 1]] | (pairs[:, 0] < pairs[:, 1])]

    roots = local_components(len(sets), pairs)
    n_links = np.bincount(
        pairs.ravel(), copies[pairs[:, ::-1]].ravel(), len(sets)
    ).astype(np.int64)
    anchor = (
        in_trie + np.bincount(pairs[in_trie[pairs[:, 1]]].ravel(), minlength=len(sets))
    ).argmax()
    match_cols = {
        "node": nodes,
        "root": nodes[roots],
        "n_links": n_links,
        "settled": roots == roots[anchor],
    }
    return pa.table({"home": block_pair["home"], **match_cols}).filter(n_links > 0)


def _remaining_assignments(assignments: DataFrame, matches: DataFrame) -> DataFrame:
    """Return sets outside each bucket's first trie. `settled` sets become probe-only, so no two are compared."""
    settled = matches.filter("settled").select("home", "node", "settled").distinct()
    remaining = assignments.filter((col("n_stored") > 1) & (col("block") > 0)).join(
        settled, ["home", "node"], "left"
    )
    is_unsettled = col("settled").isNull()
    return remaining.select(
        "home",
        "node",
        "size",
        is_unsettled.alias("is_stored"),
        is_unsettled.alias("may_link"),
    )


def _component_representatives(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """For each set with duplicates or matches, return the smallest key in its component and its link count."""
    roots = broadcast_if_small(materialize(connected_components(matches)))
    link_counts = (
        matches.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "node", "left")
    )
    n_links = col("copies") - 1 + coalesce("n_links", lit(0))
    clustered = materialize(
        sets.join(link_counts, "node", "left")
        .select(
            "digest",
            "key",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    representatives = materialize(
        clustered.groupBy("root").agg(F.min("key").alias("leader"))
    )
    return lookup_join(clustered, representatives, ["root"]).select(
        "digest", "leader", "n_links"
    )
