"""Exact substring deduplication using prefix-partitioned suffix trees.

1. A first pass counts the prefixes of all suffixes. A prefix with too many suffixes is *hot*.
2. Each suffix is assigned to the subtree of its shortest non-hot prefix, and subtrees are packed
   into groups that fit in a task's memory. If even the full seed is hot, each window becomes a
   separate suffix, with all its words as the prefix.
3. Each group builds its subtrees, whose deep internal nodes are the repeats. All their leaves
   except the earliest are merged into maximal spans per document and removed from the text.

Identical suffixes are deduplicated map-side and only the earliest is shuffled to its subtree, so
even a passage found in a third of all documents adds just one leaf per buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, desc, struct

from ridgebeam.llm import packets, text
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.suffix_trees import Anchors, later_repeats, get_seed_length
from ridgebeam.llm.tables import select_id_and_text, configure_python_tasks, materialize
from ridgebeam.runtime import broadcast_if_small, repartition_if_small

GROUP_BYTES = 12 << 20
# Caps the broadcast at 64 MB. The choice of prefixes affects partition skew, never the result.
MAX_HOT_PREFIXES = 8_000_000
_SUBTREES_PER_GROUP = 8
_RECORDS_PER_TABLE = 1 << 14
_WORD = re.compile(r"[^ \t-\r]+")


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return maximal word spans (id, ``start``, ``end``) covered by windows that occur earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Positions are zero-based word offsets, and ``end`` is exclusive. ``group_bytes`` is the target
    size of the text used to build one tree.
    """
    if not 1 <= window <= 10_000:
        raise ValueError("a window has 1 to 10,000 words")
    sc = docs.sparkSession.sparkContext
    configure_python_tasks(docs.sparkSession)
    texts = select_id_and_text(
        repartition_if_small(docs), id_column, text_column
    ).dropna()
    hot_prefixes, total_bytes = _find_hot_prefixes(
        texts, window, group_bytes // _SUBTREES_PER_GROUP
    )
    num_groups = max(sc.defaultParallelism, -(-total_bytes // group_bytes))
    map_fn = partial(
        _partition_suffixes, window, sc.broadcast(hot_prefixes), num_groups
    )
    reduce_fn = partial(_find_duplicate_spans, window)
    spans = packets.map_groups(
        texts, map_fn, reduce_fn, num_groups, "id long, start long, end long"
    )

    window_spec = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans.withColumn("gap", col("start") > prev_max_end)
    islands = gaps.withColumn("island", count_if("gap").over(window_spec)).groupBy(
        "id", "island"
    )
    return (
        islands.agg(F.min("start"), F.max("end"))
        .drop("island")
        .toDF(id_column, "start", "end")
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_bytes: int = GROUP_BYTES,
    keep_layout: bool = False,
) -> DataFrame:
    """Return each row's integer id, ``n_words``, ``n_removed`` and deduplicated ``text``.

    Words are runs of non-whitespace characters and are not normalized; the remaining words are
    joined with single spaces. Windows are matched against the full original input regardless of
    text length, never against the text left after removal. Null text has no words, and nothing is
    removed from text shorter than a window. Rows sharing an id must be exact duplicates; none
    counts as earlier, and each gets the document's result. Rows with a null id neither lose words
    nor cause removals elsewhere. Other columns are ignored, and empty input gives empty output.

    With ``keep_layout``, only the removed words and their trailing whitespace are dropped. Other
    line breaks and indentation are preserved, and text without repeats is unchanged, except that
    null becomes an empty string.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    spans = materialize(
        find_repeated_spans(texts, window, "id", "text", group_bytes), "repeats"
    )
    spans_by_doc = spans.groupBy("id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    joined_df = repartition_if_small(texts).join(
        broadcast_if_small(spans_by_doc, spans.count()), "id", "left"
    )
    schema = "id long, n_words long, n_removed long, text string"
    return joined_df.mapInArrow(
        partial(_remove_spans, keep_layout), schema
    ).withColumnRenamed("id", id_column)


def _find_hot_prefixes(
    texts: DataFrame, window: int, max_bytes: int
) -> tuple[np.ndarray, int]:
    """Return sorted hashes of prefixes whose suffixes exceed ``max_bytes``, and total suffix bytes."""
    partial_sizes = texts.mapInArrow(
        partial(_compute_prefix_sizes, window), "prefix long, bytes long"
    )
    sizes = partial_sizes.groupBy("prefix").agg(F.sum("bytes").alias("bytes"))
    oversized_df = sizes.filter(col("prefix").isNull() | (col("bytes") > max_bytes))
    hot_df = materialize(oversized_df, "prefixes")
    if hot_df.count() > MAX_HOT_PREFIXES:
        hot_df = hot_df.orderBy(desc("bytes")).limit(MAX_HOT_PREFIXES)
    table = hot_df.toArrow()
    hot_prefixes = table["prefix"].drop_null().to_numpy().view(np.uint64)
    return np.sort(hot_prefixes), pc.max(table["bytes"]).as_py() or 0


def _compute_prefix_sizes(window: int, batches: Batches) -> Batches:
    """Yield suffix bytes per prefix that recurs within a buffer. The null prefix holds the total."""
    depth = get_seed_length(window)

    def iter_prefix_tables() -> Iterator[pa.Table]:
        for batch in text.split_batches(batches):
            words = text.Words.between_blanks(batch["text"])
            hashes = words.hashes()
            anchors = Anchors.find(words, hashes, window)
            ends = anchors.start + anchors.windows + window - 1
            sizes = words.offsets[ends] - words.offsets[anchors.start]
            prefixes = np.concatenate(anchors.prefixes(hashes, depth)).view(np.int64)
            yield pa.table({"prefix": prefixes, "bytes": np.tile(sizes, depth)})

    for table in packets.buffer_tables(iter_prefix_tables()):
        prefixes, prefix_idx = np.unique(
            table["prefix"].to_numpy(), return_inverse=True
        )
        sizes = np.bincount(prefix_idx, table["bytes"].to_numpy()).astype(np.int64)
        is_recurring = np.bincount(prefix_idx) > 1
        yield pa.record_batch(
            {"prefix": prefixes[is_recurring], "bytes": sizes[is_recurring]}
        )
        yield pa.record_batch(
            {"prefix": pa.nulls(1, pa.int64()), "bytes": [sizes.sum() // depth]}
        )


def _partition_suffixes(
    window: int, crowded: Broadcast, groups: int, batches: Batches
) -> Iterator[pa.Table]:
    """Assign suffixes to groups, clearing ``words`` on later duplicates within each buffer."""
    per_slice = (
        _build_suffix_records(batch, window, crowded.value)
        for batch in text.split_batches(batches)
    )
    for suffixes in packets.buffer_tables(chain.from_iterable(per_slice)):
        ids = suffixes["id"].to_numpy()
        start = suffixes["start"].to_numpy()
        words = suffixes["words"].chunk(0)
        leaf_ids = words.dictionary_encode().indices.to_numpy()
        first_idx = np.unique(leaf_ids, return_index=True)[1][leaf_ids]
        is_duplicate = (ids > ids[first_idx]) | (
            (ids == ids[first_idx]) & (start > start[first_idx])
        )
        partition_key = np.where(
            is_duplicate,
            text.splitmix64(ids.view(np.uint64)),
            suffixes["prefix"].to_numpy(),
        )
        shuffle_columns = {
            "words": pc.if_else(is_duplicate, b"", words),
            "group": partition_key % groups,
        }
        yield pa.table(
            {name: suffixes[name] for name in ("id", "start", "length", "lead")}
            | shuffle_columns
        )


def _build_suffix_records(
    batch: pa.RecordBatch, window: int, crowded: np.ndarray
) -> Iterator[pa.Table]:
    """Yield the suffix records for a batch, each with the hash of its subtree's prefix."""
    ids = batch["id"].to_numpy()
    words = text.Words.between_blanks(batch["text"])
    hashes = words.hashes()
    anchors = Anchors.find(words, hashes, window)
    prefix = np.zeros(len(anchors.word), np.uint64)
    is_hot = np.ones(len(prefix), bool)
    for level in anchors.prefixes(hashes, get_seed_length(window)):
        prefix[is_hot] = level[is_hot]
        is_hot &= np.searchsorted(crowded, level) < np.searchsorted(
            crowded, level, "right"
        )
    starts = text.ranges(anchors.start[is_hot], anchors.windows[is_hot])
    window_anchors = Anchors(starts, starts, np.ones_like(starts))
    parts = (
        (anchors[~is_hot], prefix[~is_hot]),
        (window_anchors, window_anchors.prefixes(hashes, window)[-1]),
    )
    for part, prefix_hashes in parts:
        for start in range(0, len(prefix_hashes), _RECORDS_PER_TABLE):
            chunk = slice(start, start + _RECORDS_PER_TABLE)
            yield part[chunk].records(ids, words, window).append_column(
                "prefix", [prefix_hashes[chunk]]
            )


def _find_duplicate_spans(window: int, suffixes: pa.Table) -> pa.Table:
    has_words = pc.not_equal(suffixes["words"], b"")
    duplicates = suffixes.filter(pc.invert(has_words))
    start = duplicates["start"].cast(pa.int64())
    duplicate_spans = pa.table(
        {
            "id": duplicates["id"],
            "start": start,
            "end": pc.add(start, duplicates["length"]),
        }
    )
    return pa.concat_tables(
        [duplicate_spans, later_repeats(suffixes.filter(has_words), window)]
    )


def _remove_spans(keep_layout: bool, batches: Batches) -> Batches:
    for batch in text.split_batches(batches):
        words = text.Words.between_blanks(batch["text"])
        span_counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        row_idx, spans = (
            np.repeat(np.arange(len(batch)), span_counts),
            batch["spans"].flatten(),
        )
        start, end = (
            np.minimum(field.to_numpy(), words.counts[row_idx])
            for field in spans.flatten()
        )
        keep_mask = np.ones(words.first[-1], bool)
        keep_mask[text.ranges(words.first[row_idx] + start, end - start)] = False
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_words": words.counts,
                "n_removed": np.diff(text.counts_to_offsets(~keep_mask)[words.first]),
                "text": (
                    _remove_spans_preserving_layout(batch)
                    if keep_layout
                    else _joined(words, keep_mask)
                ),
            }
        )


def _joined(words: text.Words, keep_mask: np.ndarray) -> pa.Array:
    lengths = np.diff(words.offsets)
    offsets = text.counts_to_offsets(lengths * keep_mask)[words.first]
    untrimmed = text.to_binary_array(words.data[np.repeat(keep_mask, lengths)], offsets)
    return pc.ascii_rtrim(untrimmed.cast(pa.string(), safe=False), " ")


def _remove_spans_preserving_layout(batch: pa.RecordBatch) -> pa.Array:
    texts = text.fill_null_texts(batch["text"]).to_pylist()
    for row_idx, spans in enumerate(batch["spans"].to_pylist()):
        if spans:
            starts = [
                *(word.start() for word in _WORD.finditer(texts[row_idx])),
                len(texts[row_idx]),
            ]
            word_bounds = sorted(bound for span in spans for bound in span.values())
            char_bounds = [
                0,
                *np.take(starts, word_bounds, mode="clip"),
                len(texts[row_idx]),
            ]
            texts[row_idx] = "".join(
                texts[row_idx][start:end] for start, end in batched(char_bounds, 2)
            )
    return pa.array(texts, pa.string())
