"""Detect exact and near-duplicate benchmark items in documents using only DataFrame functions.

1. Slide windows of every item size over the documents. Windows start only at shingles that occur
   in the benchmark, since starting earlier would only add non-matching words.
2. Compute the SimHash of each window's words as a difference of prefix sums.
3. Split the fingerprints into blocks. Two fingerprints within Hamming distance `radius` differ by at
   most `radius // BLOCKS` bits in some block, so indexing the item blocks with all such bit flips lets
   an equi-join find every fingerprint within the radius (multi-index hashing, Norouzi et al. 2012).
4. Verify the candidates using the exact weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    first,
    flatten,
    get,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from firmrisk.errors import InputError
from firmrisk.functions.columns import collection_literal
from firmrisk.llm.corpus import document_key
from firmrisk.operators.joins import fits_broadcast, lookup_join, salted_join
from firmrisk.session import materialize, chunk_count, row_count

WORD_PATTERN = r"[\p{L}\p{N}]+"
BLOCKS, BLOCK_BITS = 5, 12
FINGERPRINT_BITS = BLOCKS * BLOCK_BITS
# Weights are integers, so a similarity exactly at the threshold is never rounded below it.
FULL_WEIGHT = 1_000_000


@dataclass(frozen=True)
class SimHash:
    """SimHash with the per-bit votes packed as `width`-bit counters into `width` integers."""

    width: int

    @classmethod
    def for_words(cls, n_words: int) -> SimHash:
        """Create a SimHash with the smallest counter width that can hold `n_words`."""
        return cls(
            next(width for width in (10, 12, 15, 20, 30, 60) if n_words < 1 << width)
        )

    @property
    def _ones(self) -> int:
        return sum(1 << bit for bit in range(0, FINGERPRINT_BITS, self.width))

    def votes(self, word_hash: Column) -> list[Column]:
        """Return the packed votes for one word, to be summed over all words in a text."""
        return [
            shiftrightunsigned(word_hash, shift).bitwiseAND(self._ones)
            for shift in range(self.width)
        ]

    def fingerprint(self, votes: list[Column], n_words: Column) -> Column:
        """Return the bits set in more than half of the word hashes. A bias sets only those counters' top bits."""
        bias = (
            (1 << self.width - 1) - 1 - shiftright(n_words.cast("long"), 1)
        ) * self._ones
        majority_bits = [
            shiftright(vote_sum + bias, self.width - 1).bitwiseAND(self._ones)
            for vote_sum in votes
        ]
        return reduce(
            lambda acc, bits: acc.bitwiseOR(bits),
            map(shiftleft, majority_bits, range(self.width)),
        )


def join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join each window to every `item` of the same `size` whose `fingerprint` is within Hamming distance `radius`."""
    fingerprint = col("fingerprint")
    block_keys = [
        shiftleft(col("size").cast("long") * BLOCKS + block, BLOCK_BITS)
        + shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)
        for block in range(BLOCKS)
    ]
    flip_masks = [
        mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]
    index = (
        items.select(
            "item",
            fingerprint.alias("item_fingerprint"),
            explode(array(*block_keys)).alias("block"),
        )
        .withColumn("flip", explode(collection_literal(flip_masks, "array<long>")))
        .select(
            "item",
            "item_fingerprint",
            col("block").bitwiseXOR(col("flip")).alias("block"),
        )
    )
    return (
        lookup_join(
            windows.withColumn("block", explode(array(*block_keys))),
            materialize(index),
            ["block"],
        )
        .withColumn(
            "distance", bit_count(fingerprint.bitwiseXOR(col("item_fingerprint")))
        )
        .filter(col("distance") <= radius)
        .drop("block", "fingerprint", "item_fingerprint")
        .distinct()
    )


@dataclass(frozen=True)
class Decontaminator:
    """Matches windows of documents (`doc_id`, `text`) against benchmark items (`item_id`, `text`).

    Words are lowercased runs of letters and digits. A shingle shared by `n` distinct items, such as
    task instructions, has weight `1 / sqrt(n)` in those items; all others have weight 1. On either
    side, text that is null, empty or shorter than one shingle never matches. Null ids are preserved,
    duplicate rows are reported once, and an empty input on either side produces no matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.radius < 0 or not 0 < self.threshold <= 1:
            raise InputError(
                "Shingles need a word, the radius cannot be negative, and the threshold lies in (0, 1]."
            )

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best window for each matching document and item, breaking ties by earliest position.

        The output has `doc_id`, `item_id`, `similarity`, the Hamming `distance` between fingerprints,
        and the window's zero-based offset `first_word` and length `n_words`.
        """
        return self._matches(docs, benchmark).select("key.doc_id", "item_id", "best.*")

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark item, preserving all columns."""
        contaminated_keys = materialize(
            self._matches(docs, benchmark).select("key").distinct()
        )
        keyed_docs = docs.select(document_key(docs), struct("*").alias("row"))
        return lookup_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
            "row.*"
        )

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = materialize(
            benchmark.select(
                col("item_id").cast("long"), _extract_words().alias("words")
            )
            .filter(F.size("words") >= self.shingle_words)
            .distinct()
            .withColumns(
                {"item": monotonically_increasing_id(), "size": F.size("words")}
            )
        )
        # Safe to collect: there are fewer than sqrt(2 * total benchmark words) distinct sizes.
        sizes = sorted(size for (size,) in items.select("size").distinct().collect())
        max_size = max(sizes, default=self.shingle_words)
        simhash = SimHash.for_words(2 * max_size)

        tiles = materialize(self._tiles(docs, items, max_size))
        neighbors = join_within_radius(
            _window_fingerprints(tiles, sizes, simhash),
            _item_fingerprints(items, simhash),
            self.radius,
        )
        candidates = neighbors.join(tiles, "tile").select(
            "key",
            "item",
            "distance",
            (col("tile_start") + col("start")).alias("first_word"),
            F.slice("words", col("start") + 1, col("size")).alias("words"),
        )
        return self._verify(materialize(candidates), items)

    def _positions(self, texts: DataFrame) -> DataFrame:
        """Explode to one row per word, with its `position` and the hash of the `shingle` starting there."""
        shingle_terms = [
            get("words", col("position") + offset)
            for offset in range(self.shingle_words)
        ]
        positions = texts.select(
            "*", posexplode_outer("words").alias("position", "word")
        )
        return positions.withColumn("shingle", xxhash64(*shingle_terms)).drop("word")

    def _tiles(self, docs: DataFrame, items: DataFrame, tile_size: int) -> DataFrame:
        """Group window `starts` into tiles of `tile_size` words, each with the words its windows can span."""
        texts = docs.select(document_key(docs), _extract_words().alias("words"))
        item_shingles = materialize(
            self._positions(items)
            .filter(self._is_whole_shingle())
            .select("shingle")
            .distinct()
        )
        if fits_broadcast(item_shingles):
            starts = self._positions(texts).join(
                broadcast(item_shingles), "shingle", "left_semi"
            )
        else:
            doc_shingles = self._positions(texts).drop("words")
            starts = (
                salted_join(doc_shingles, item_shingles, ["shingle"], "left_semi")
                .distinct()
                .join(texts.distinct(), "key")
            )
        start = col("position") % tile_size
        tile_start = col("position") - start
        tile_words = F.slice("words", tile_start + 1, 2 * tile_size)
        return (
            starts.select(
                "key",
                tile_start.alias("tile_start"),
                start.alias("start"),
                tile_words.alias("words"),
            )
            .groupBy("key", "tile_start")
            .agg(collect_set("start").alias("starts"), first("words").alias("words"))
            .withColumn("tile", monotonically_increasing_id())
        )

    def _is_whole_shingle(self) -> Column:
        return col("position") + self.shingle_words <= F.size("words")

    def _shingles(self) -> Column:
        starts = sequence(lit(1), F.size("words") - self.shingle_words + 1)
        shingles = transform(
            starts,
            lambda start: array_join(F.slice("words", start, self.shingle_words), " "),
        )
        return array_distinct(shingles)

    def _with_item_shingles(self, candidates: DataFrame, items: DataFrame) -> DataFrame:
        """Add the shingles of each candidate's item, grouped `by_weight`, and their total `item_weight`."""
        text_hash = xxhash64("words").alias("text")
        shingles = items.select(
            "item", "item_id", text_hash, explode(self._shingles()).alias("shingle")
        )
        weight = ceil(FULL_WEIGHT / sqrt(count_distinct("text")))
        weights = shingles.groupBy("shingle").agg(weight.alias("weight"))
        weighted_items = (
            lookup_join(shingles, materialize(weights), ["shingle"])
            .groupBy("item", "item_id", "weight")
            .agg(collect_list("shingle").alias("members"))
            .groupBy("item", "item_id")
            .agg(
                collect_list(struct("weight", "members")).alias("by_weight"),
                F.sum(col("weight") * F.size("members")).alias("item_weight"),
            )
        )
        if fits_broadcast(shingles):
            return candidates.join(broadcast(weighted_items), "item")
        return salted_join(candidates, weighted_items, ["item"])

    def _verify(self, candidates: DataFrame, items: DataFrame) -> DataFrame:
        """Keep the `best` candidate per document and item if its weighted Jaccard similarity meets the threshold."""
        intersection_weight = aggregate(
            "by_weight",
            lit(0).cast("long"),
            lambda acc, group: acc
            + group.weight * F.size(array_intersect("shingles", group.members)),
        )
        n_unmatched = F.size(
            array_except("shingles", flatten("by_weight.members"))
        ).cast("long")
        similarity = intersection_weight / (
            col("item_weight") + FULL_WEIGHT * n_unmatched
        )
        window = struct("similarity", "distance", "first_word", "n_words")
        return (
            self._with_item_shingles(candidates, items)
            .withColumn("shingles", self._shingles())
            .withColumns({"n_words": F.size("words"), "similarity": similarity})
            .groupBy("key", "item_id")
            .agg(
                min_by(
                    window,
                    struct(-col("similarity"), "first_word", "distance", "n_words"),
                ).alias("best")
            )
            .filter(col("best.similarity") >= self.threshold)
        )


def _extract_words() -> Column:
    return regexp_extract_all(lower(col("text").cast("string")), lit(WORD_PATTERN), 0)


def _item_fingerprints(items: DataFrame, simhash: SimHash) -> DataFrame:
    votes = [F.sum(vote) for vote in simhash.votes(xxhash64("word"))]
    words = items.select("item", "size", explode("words").alias("word"))
    return words.groupBy("item", "size").agg(
        simhash.fingerprint(votes, col("size")).alias("fingerprint")
    )


def _window_fingerprints(
    tiles: DataFrame, sizes: list[int], simhash: SimHash
) -> DataFrame:
    """Compute a fingerprint for each window start and size. Windows are truncated at the end of the document."""
    cumulative_window = (
        Window.partitionBy("tile")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_votes = array(
        *[
            F.sum(vote).over(cumulative_window)
            for vote in simhash.votes(col("word_hash"))
        ]
    )
    n_partitions = chunk_count(
        tiles.sparkSession, row_count(tiles), cost=2 * max(sizes, default=1)
    )
    prefix_sums = (
        tiles.repartition(n_partitions, "tile")
        .select("tile", "starts", posexplode("words").alias("at", "word"))
        .withColumns(
            {
                "is_start": array_contains("starts", col("at")),
                "word_hash": xxhash64("word"),
            }
        )
        .withColumn("votes", cumulative_votes)
        .groupBy("tile")
        .agg(
            collect_list(when(col("is_start"), col("at"))).alias("starts"),
            sort_array(collect_list(struct("at", "votes")))["votes"].alias("sums"),
        )
    )
    start, n_words = col("start"), col("n_words")

    def zero_if_null(value: Column) -> Column:
        # Keep the fingerprint non-nullable, or the join would evaluate it a second time for its null check.
        return coalesce(value, lit(0))

    votes = [
        zero_if_null(col("through")[i]) - zero_if_null(col("before")[i])
        for i in range(simhash.width)
    ]
    return (
        prefix_sums.select("tile", "sums", explode("starts").alias("start"))
        .withColumn("size", explode(collection_literal(sizes, "array<int>")))
        .withColumn("n_words", least("size", F.size("sums") - start))
        .withColumns(
            {
                "before": get("sums", start - 1),
                "through": get("sums", start + n_words - 1),
            }
        )
        .select(
            "tile",
            "start",
            "size",
            simhash.fingerprint(votes, zero_if_null(n_words)).alias("fingerprint"),
        )
    )
