"""Detect benchmark contamination by weighted shingle overlap with item-sized document passages.

Each document shingle is looked up in an inverted index of the benchmark items. The hits give an
upper bound on the weight a passage can share with an item. Wherever that bound reaches the
threshold, the exact similarity is computed at every alignment, so no passage that meets the
threshold is missed, even if truncated or edited. Shingles are compared by 64-bit hashes.

Words are weighted by inverse document frequency (IDF) over the items, which downweights the
template text shared by a task's items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ridgebeam.llm import text
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.simhash import MAX_WEIGHT
from ridgebeam.llm.tables import (
    select_id_and_text,
    configure_python_tasks,
    materialize,
    exclude_ids,
)
from ridgebeam.runtime import repartition_if_small

INDEX_BYTES = 2 << 20
_WEIGHT_CELLS = 1 << 20
_SLICE_BYTES = 1 << 17
_MATCHES_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchCriteria:
    """Shingle size and similarity threshold for matching a passage to a benchmark item.

    Shingles are ``shingle_words`` words long. A passage matches when the weight of the shared
    shingles, divided by the larger of the passage's and item's total weights, is at least
    ``similarity``. A passage is as long as the item unless truncated at a document boundary.
    """

    shingle_words: int = 5
    similarity: float = 0.75


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the best match per document and item as (id, ``item_id``, ``start``, ``similarity``).

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. Case and punctuation are
    ignored. ``start`` is a zero-based word offset, and ties go to the earliest passage. The index
    is broadcast in shards covering about ``index_bytes`` of item text each. Every shard takes one
    pass over the documents, with no shuffle.
    """
    spark = docs.sparkSession
    configure_python_tasks(spark)
    texts = select_id_and_text(repartition_if_small(docs), id_column, text_column)
    items = materialize(
        select_id_and_text(benchmark, "item_id", "text").distinct(), "items"
    )
    weights = compute_word_weights(items)
    n_shards = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // index_bytes + 1
    match_dfs = []
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("id", "text"), lit(n_shards)) == shard
        ).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(shard_items, weights, criteria))
        schema = "id long, item_id long, start long, similarity double"
        match_dfs.append(
            materialize(texts.mapInArrow(partial(_search, index), schema), "matches")
        )
        index.unpersist()
    return reduce(DataFrame.unionByName, match_dfs).withColumnRenamed("id", id_column)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``contaminated``, ``n_items`` and best ``similarity`` (or 0).

    Texts are searched in full regardless of length; null and empty texts are never flagged. Items
    that are null or shorter than a shingle match nothing. Duplicate items count once, and all items
    with a null id count as one. Rows with the same id, including null, get the same result. Other
    columns are ignored. Empty input returns no rows, and an empty benchmark flags no documents.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    matches = find_matches(texts, benchmark, criteria, "id")
    match_stats = matches.groupBy(col("id").alias("found")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("similarity").alias("best"),
    )
    return texts.join(match_stats, col("id").eqNullSafe(col("found")), "left").select(
        col("id").alias(id_column),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags, preserving all columns."""
    matches = find_matches(
        select_id_and_text(docs, id_column, text_column), benchmark, criteria, "id"
    )
    return exclude_ids(docs, matches.select("id"), id_column)


def compute_word_weights(items: DataFrame) -> np.ndarray:
    """Return a lookup table of IDF weights from 1 to ``MAX_WEIGHT``, indexed by word hash."""
    buckets = (
        items.mapInArrow(_extract_word_cells, "cell long")
        .groupBy("cell")
        .count()
        .toArrow()
    )
    item_counts = np.zeros(_WEIGHT_CELLS)
    item_counts[buckets["cell"].to_numpy()] = buckets["count"].to_numpy()
    idf = np.log2((items.count() + 1) / np.maximum(item_counts, 1))
    return np.clip(np.ceil(idf), 1, MAX_WEIGHT).astype(np.uint8)


class ItemIndex:
    """Inverted index from weighted shingles to candidate benchmark items.

    Each item's most widely shared shingles are pruned from the index, as long as their combined
    weight stays below the match threshold. The pruned weight, ``unlisted``, is added to every
    passage's upper bound, so a task's template text neither makes all its items candidates nor
    causes a missed match.
    """

    def __init__(
        self, items: pa.Table, weights: np.ndarray, criteria: MatchCriteria
    ) -> None:
        self.ids = items["id"].to_pylist()
        self.weights = weights
        self.matching = criteria
        words, shingles, weights = self._shingled(items["text"].combine_chunks())
        self.spans = np.maximum(words.counts - criteria.shingle_words + 1, 0)
        starts = words.window_starts(criteria.shingle_words)
        item_idx = words.text_of(starts)
        starts = starts[np.lexsort((shingles[starts], item_idx))]
        starts = starts[text.find_run_starts(item_idx, shingles[starts])]
        item_idx = words.text_of(starts)
        self.shingles = shingles[starts]
        weights = weights[starts]
        self.first = np.searchsorted(item_idx, np.arange(len(self.ids) + 1))
        prefix_sums = text.counts_to_offsets(weights)[self.first]
        self.totals = np.diff(prefix_sums)

        _, inverse, item_counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        freq_order = np.lexsort((-item_counts[inverse], item_idx))
        cum_fractions = (
            np.cumsum(weights[freq_order]) - prefix_sums[item_idx]
        ) / self.totals[item_idx]
        is_pruned = (cum_fractions < criteria.similarity) & (
            item_counts[inverse[freq_order]] > 1
        )
        pruned = freq_order[is_pruned]
        indexed = freq_order[~is_pruned]
        self.unlisted = np.bincount(item_idx[pruned], weights[pruned], len(self.ids))
        indexed = indexed[np.argsort(self.shingles[indexed])]
        self.entries = self.shingles[indexed], item_idx[indexed], weights[indexed]
        self.occupied = np.zeros(_WEIGHT_CELLS, bool)
        self.occupied[_cells(self.shingles[indexed])] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield (row, item id, word offset, similarity) for the best match per text and item."""
        words, shingles, weights = self._shingled(texts)
        ends = words.first[1:] - self.matching.shingle_words + 1
        best: dict[tuple[int, int], tuple[int, float]] = {}
        for row, item, low, high in self._candidates(words, shingles):
            span = self.spans[item]
            window = slice(max(low, words.first[row]), min(high + span, ends[row]))
            starts = np.arange(low, high + 1) - window.start
            similarities = self._similarities(
                item, shingles[window], weights[window], starts
            )
            similarity = similarities.max()
            best_similarity = best.get((row, item), (0, 0.0))[1]
            if similarity > best_similarity and similarity >= self.matching.similarity:
                best[row, item] = (
                    max(low + similarities.argmax() - words.first[row], 0),
                    similarity,
                )
        return ((row, self.ids[item], *match) for (row, item), match in best.items())

    def _shingled(self, texts: pa.Array) -> tuple[text.Words, np.ndarray, np.ndarray]:
        """Return the words, plus the hash and summed word weight of the shingle starting at each."""
        words = text.Words.folded(texts)
        size = self.matching.shingle_words
        hashes = words.hashes()
        prefix_sums = text.counts_to_offsets(self.weights[_cells(hashes)])
        return (
            words,
            text.hash_ngrams(hashes, size),
            prefix_sums[size:] - prefix_sums[:-size],
        )

    def _hits(self, words: text.Words, shingles: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the item, word offset and weight of each index hit, sorted in that order."""
        keys, item_idx, weights = self.entries
        starts = np.flatnonzero(self.occupied[_cells(shingles)])
        starts = starts[
            starts + self.matching.shingle_words
            <= words.first[words.text_of(starts) + 1]
        ]
        first_entry = np.searchsorted(keys, shingles[starts])
        counts = np.searchsorted(keys, shingles[starts], "right") - first_entry
        starts = np.repeat(starts, counts)
        entry_idx = text.ranges(first_entry, counts)
        order = np.argsort(item_idx[entry_idx], kind="stable")
        return item_idx[entry_idx[order]], starts[order], weights[entry_idx[order]]

    def _candidates(self, words: text.Words, shingles: np.ndarray) -> list:
        """Return the row, item, and lowest and highest start of each run of candidate passages.

        A passage's overlap is bounded using the hits within one item length of its first hit.
        """
        item, starts, weights = self._hits(words, shingles)
        row = words.text_of(starts)
        sums = text.counts_to_offsets(weights)
        key_base = item * words.first[-1]
        ends = np.minimum(starts + self.spans[item], words.first[row + 1])
        bound = (
            sums[np.searchsorted(key_base + starts, key_base + ends)]
            - sums[:-1]
            + self.unlisted[item]
        )
        is_candidate = bound / self.totals[item] >= self.matching.similarity
        row = row[is_candidate]
        item = item[is_candidate]
        high = starts[is_candidate]
        low = high - self.spans[item] + 1
        runs = text.find_run_starts(row, item, np.cumsum(low > np.roll(high, 1)))
        max_starts = np.maximum.reduceat(high, runs)
        return np.column_stack((row[runs], item[runs], low[runs], max_starts)).tolist()

    def _similarities(
        self, item: int, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute the item's similarity to the passages at ``starts``.

        Passages may extend past either end of ``shingles``. A shingle counts only in passages that
        contain it but not its previous occurrence. These passages have consecutive starts, so a
        cumulative sum gives all passage weights at once.
        """
        span = self.spans[item]
        positions = np.arange(len(shingles))
        order = np.argsort(shingles, kind="stable")
        duplicates = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
        enter_at = positions.copy()
        exit_at = positions + span
        enter_at[order[duplicates + 1]] = np.maximum(
            order[duplicates + 1], exit_at[order[duplicates]]
        )

        def sum_windows(values: np.ndarray) -> np.ndarray:
            deltas = np.bincount(enter_at, values, len(positions) + span) - np.bincount(
                exit_at, values
            )
            return np.cumsum(deltas)[starts + span - 1]

        item_shingles = self.shingles[self.first[item] : self.first[item + 1]]
        is_shared = (
            item_shingles.take(np.searchsorted(item_shingles, shingles), mode="clip")
            == shingles
        )
        return sum_windows(weights * is_shared) / np.maximum(
            self.totals[item], sum_windows(weights)
        )


def _cells(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WEIGHT_CELLS - 1)


def _extract_word_cells(batches: Batches) -> Batches:
    for batch in text.split_batches(batches):
        words = text.Words.folded(batch["text"])
        buckets, _ = text.deduplicate_lists(_cells(words.hashes()), words.first)
        yield pa.record_batch({"cell": buckets})


def _search(index: Broadcast, batches: Batches) -> Batches:
    for batch in text.split_batches(batches, _SLICE_BYTES):
        if matches := list(index.value.search(batch["text"])):
            rows, *match_columns = map(list, zip(*matches))
            yield pa.record_batch(
                [batch["id"].take(rows), *match_columns], schema=_MATCHES_SCHEMA
            )
