"""Exact near-duplicate clustering using a parity-sketch join on word shingles.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The sketches of two linked sets differ in few bits, hence in few blocks, so by the pigeonhole
   principle they share one of their rarest blocks. Block frequencies are computed over the whole
   corpus, which keeps boilerplate out of the join.
3. Documents that share such a block are grouped under a leader. Each neighbourhood is verified in
   tiles of bounded size: first by Hamming distance, then by set intersection.
4. Tiles emit spanning links, never all pairs, and their connected components are the clusters.
   Optionally, they also emit each member's link count.

No step introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    struct,
)

from ridgebeam.llm import packets, tables, text
from ridgebeam.llm.components import find_component_roots
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.parity_sketches import (
    SimilarityThreshold,
    count_linked,
    merge_linked,
    build_shingle_sets,
    build_sketch_blocks,
)
from ridgebeam.llm.tables import (
    count_and_broadcast_if_small,
    join_groups,
    select_id_and_text,
    configure_python_tasks,
    materialize,
    with_group_aggregates,
    exclude_ids,
)
from ridgebeam.runtime import repartition_if_small

SHINGLES_PER_GROUP = 1_500_000
SHINGLES_PER_PIECE = 1 << 19
# Per-member overhead, in shingles, so the piece size also bounds the number of members.
_MEMBER_WEIGHT = 256
_SHARED_BLOCKS_SCHEMA = "bucket long, frequency long, id long, band byte, spare int"


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id`` (smallest connected id).

    Words are runs of non-whitespace characters with A-Z lowercased. Texts are never truncated, and
    one shorter than a shingle is a single shingle. A null or wordless text has no shingles and no
    links. The similarity threshold is inclusive. Rows that share an id must be duplicates; they
    count as one document and each gets its result. A row with a null id has no links and a null
    component. Other columns are ignored; empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other documents directly linked to each one.
    Exact duplicates add no cost, but a cluster of near duplicates then needs one comparison per
    pair, distributed over tiles, whereas finding its component needs only one per member.
    """
    configure_python_tasks(docs.sparkSession)
    texts = select_id_and_text(repartition_if_small(docs), id_column, text_column)
    hash_sets = partial(_hash_shingle_sets, similarity.words)
    digests = materialize(
        texts.mapInArrow(hash_sets, "id long, size long, digest binary"), "sets"
    )
    linkable = digests.filter("id IS NOT NULL AND size > 0")
    exact_matches = with_group_aggregates(
        linkable, "digest", at_least=2, original=F.min("id")
    )
    duplicates = materialize(
        exact_matches.filter("id > original").select("id", "original").distinct(),
        "copies",
    )

    deduplicated = texts.filter("id IS NOT NULL").join(
        count_and_broadcast_if_small(duplicates), "id", "left_anti"
    )
    n_shingles = linkable.agg(F.sum("size")).first()[0] or 0
    members = _build_neighbourhoods(
        _find_shared_blocks(deduplicated, n_shingles, similarity), digests
    )
    roots = find_component_roots(
        _verify_candidates(_build_tiles_within_pieces(members), texts, similarity)
    )
    split_members = members.filter("pieces > 1")
    if not split_members.isEmpty():
        tiles = materialize(_build_tiles_across_pieces(split_members, roots), "tiles")
        if not tiles.isEmpty():
            roots = find_component_roots(
                roots.unionByName(_verify_candidates(tiles, texts, similarity))
            )

    # Look up roots once per distinct shingle set, then propagate them to its duplicates.
    distinct_sets = linkable.groupBy("digest").agg(
        count("*").alias("members"), F.min("id").alias("id")
    )
    count_columns = ["n_links"] if count_links else []
    if count_links:
        distinct_sets = distinct_sets.join(
            _count_links(members, duplicates, texts, similarity), "id", "left"
        )
        distinct_sets = distinct_sets.fillna(0, count_columns)
    distinct_sets = distinct_sets.join(roots, "id", "left")
    distinct_sets = distinct_sets.selectExpr(
        "digest", "members", "coalesce(root, id) AS root", *count_columns
    )
    linked = join_groups(linkable, distinct_sets, "digest").select(
        "id", "size", "root", *count_columns
    )
    unlinkable = digests.filter("id IS NULL OR size = 0").selectExpr(
        "*", "id AS root", "0L AS n_links"
    )
    result = linked.union(unlinkable.select(linked.columns))
    return result.toDF(id_column, "n_shingles", "component_id", *count_columns)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with a null id or no words are retained, as are repeated rows of a retained document.
    """
    components = find_similarity_components(
        select_id_and_text(docs, id_column, text_column), similarity, "id"
    )
    duplicate_ids = materialize(
        components.filter("component_id < id").select("id"), "duplicates"
    )
    return exclude_ids(docs, duplicate_ids, id_column)


def _hash_shingle_sets(words: int, batches: Batches) -> Batches:
    for batch in text.split_batches(batches):
        hashes, offsets = build_shingle_sets(batch["text"], words)
        digests = [
            hashlib.sha256(shingles).digest()[:16]
            for shingles in np.split(hashes, offsets[1:-1])
        ]
        yield pa.record_batch(
            {"id": batch["id"], "size": np.diff(offsets), "digest": digests}
        )


def _find_shared_blocks(
    texts: DataFrame, n_shingles: int, similarity: SimilarityThreshold
) -> DataFrame:
    """Return every sketch block that occurs at least twice, with its bucket and bucket size."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    groups = max(parallelism, -(-n_shingles // SHINGLES_PER_GROUP))
    emit_records = partial(
        _emit_block_records, similarity, groups, tables.HOT_GROUP_ROWS
    )
    counts = materialize(
        packets.map_groups(
            texts, emit_records, _count_blocks, groups, _SHARED_BLOCKS_SCHEMA
        ),
        "blocks",
    )
    totals = counts.filter("id IS NULL").selectExpr("bucket", "frequency AS members")
    hot_blocks = join_groups(
        counts.filter("frequency IS NULL").drop("frequency"), totals, "bucket"
    )
    return counts.dropna().unionByName(
        hot_blocks.withColumnRenamed("members", "frequency")
    )


def _emit_block_records(
    similarity: SimilarityThreshold, groups: int, hot_rows: int, batches: Batches
) -> Iterator[pa.Table]:
    """Yield blocks for counting, pre-aggregating each hot bucket to one record per buffer.

    A block is routed to its bucket's group with weight 1 and counted there. To avoid skew, a bucket
    that is hot within a buffer sends only a partial count; its blocks are hash-partitioned by id
    with weight 0, and are the only ones that need a join to look up their frequency.
    """
    chunks = text.split_batches(batches)
    sketches = (
        build_sketch_blocks(chunk["id"].to_numpy(), chunk["text"], similarity)
        for chunk in chunks
    )
    for blocks in packets.buffer_tables(sketches):
        keys = blocks["key"].to_numpy()
        order = np.argsort(keys)
        starts = text.find_run_starts(keys[order])
        counts = np.diff(starts, append=len(keys))
        is_hot = counts > hot_rows
        hot_indices = order[np.repeat(is_hot, counts)]
        partial_count_indices = order[starts[is_hot]]
        records = pa.concat_tables(
            [blocks, blocks.take(partial_count_indices)]
        ).combine_chunks()
        weight = np.concatenate(
            (np.ones(len(keys), np.int32), counts[is_hot]), dtype=np.int32
        )
        weight[hot_indices] = 0
        keys = records["key"].to_numpy()
        bucket_group = ((keys >> 32) % groups).astype(np.int32)
        group = bucket_group.copy()
        group[hot_indices] = (
            text.splitmix64(blocks["id"].to_numpy()[hot_indices].view(np.uint64))
            % groups
        )
        extra_columns = {
            "home": bucket_group,
            "code": keys.astype(np.uint32),
            "weight": weight,
            "group": group,
        }
        yield pa.table(
            {name: records[name] for name in ("id", "band", "spare")} | extra_columns
        )


def _count_blocks(records: pa.Table) -> pa.Table:
    """Return counted shared blocks, hot blocks (null frequency) and hot-bucket totals (null id)."""
    buckets = (
        records["home"].to_numpy().astype(np.int64) << 32 | records["code"].to_numpy()
    )
    weights = records["weight"].to_numpy()
    _, bucket_indices = np.unique(buckets, return_inverse=True)
    frequency = np.bincount(bucket_indices, weights).astype(np.int64)[bucket_indices]
    output_mask = (weights == 0) | ((weights == 1) & (frequency > 1))
    partial_count_indices = np.flatnonzero(weights > 1)
    output_mask[
        partial_count_indices[
            np.unique(buckets[partial_count_indices], return_index=True)[1]
        ]
    ] = True
    records = records.filter(output_mask)
    weights = weights[output_mask]
    return pa.table(
        {
            "bucket": buckets[output_mask],
            "frequency": pa.array(frequency[output_mask], mask=weights == 0),
            "id": pa.array(records["id"].to_numpy(), mask=weights > 1),
            "band": records["band"],
            "spare": records["spare"],
        }
    )


def _build_neighbourhoods(shared_blocks: DataFrame, digests: DataFrame) -> DataFrame:
    """Return ``(leader, id, weight, pieces)`` rows where any two linked documents share a leader.

    Each sketch drops its ``spare`` most frequent blocks. A bucket's leader is the member with the
    most remaining blocks, which in a cluster of near duplicates is the one nearest to all others.
    """
    frequency_window = Window.partitionBy("id", "band").orderBy(
        desc("frequency"), "bucket"
    )
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_blocks.withColumns(
        {
            "place": row_number().over(frequency_window),
            "left": count("*").over(unbounded_window) - col("spare"),
        }
    )
    rare_blocks = materialize(
        ranked.filter("place > spare").select("bucket", "id", "left"), "buckets"
    )
    with_leaders = with_group_aggregates(
        rare_blocks, "bucket", at_least=2, leader=F.max(struct("left", "id"))["id"]
    )
    weights = digests.groupBy("id").agg(
        (F.max("size") + _MEMBER_WEIGHT).alias("weight")
    )
    members = materialize(
        with_leaders.select("leader", "id").distinct().join(weights, "id"), "members"
    )
    with_piece_counts = with_group_aggregates(
        members, "leader", at_least=2, pieces=_count_pieces(F.sum("weight"))
    )
    return materialize(with_piece_counts.drop("members"), "members")


def _count_pieces(weight: Column) -> Column:
    return ceil(weight / SHINGLES_PER_PIECE)


def _build_tiles_within_pieces(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood piece; most neighbourhoods fit in a single piece.

    In larger ones the leader is replicated to every piece and each other member to at most two,
    which connects a near-duplicate cluster of any size at linear cost.
    """
    pieces_expr = (
        "array(pmod(xxhash64(leader, id), pieces), pmod(xxhash64(id, leader), pieces))"
    )
    tiles_expr = (
        f"if(id = leader, sequence(0, pieces - 1), array_distinct({pieces_expr}))"
    )
    return members.selectExpr(
        "leader", f"explode({tiles_expr}) AS tile", "true AS probe", "id", "id AS label"
    )


def _build_tiles_across_pieces(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles for the pairs in a split neighbourhood that could still merge two components.

    Members of the largest component need no comparison with each other. Each piece of the remaining
    members (``strays`` pieces in total) is paired with itself and every later piece.
    """
    labelled = members.join(roots, "id", "left").withColumn(
        "label", coalesce("root", "id")
    )
    labelled = materialize(
        labelled.select("leader", "id", "weight", "label"), "members"
    )
    component_sizes = labelled.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("members")
    )
    tiling_plans = component_sizes.groupBy("leader").agg(
        F.sum("members").alias("members"),
        F.max(struct("weight", "label"))["label"].alias("main"),
        _count_pieces(F.max("weight")).alias("mains"),
        _count_pieces(F.sum("weight") - F.max("weight")).alias("strays"),
    )
    piece_expr = "if(label = main, strays + pmod(xxhash64(id), mains), pmod(xxhash64(id), strays))"
    with_plans = join_groups(labelled, tiling_plans.filter("strays > 0"), "leader")
    piece_pairs = with_plans.withColumn("piece", expr(piece_expr)).withColumn(
        "other", expr("explode(sequence(0, strays - 1 + if(label = main, 0, mains)))")
    )
    tile_expr = (
        "least(piece, other) * (strays + mains) + greatest(piece, other) AS tile"
    )
    return piece_pairs.selectExpr(
        "leader", tile_expr, "piece <= other AS probe", "id", "label"
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Return ``(id, root)`` links between the labels that are connected within each tile."""
    tile_texts = texts.join(count_and_broadcast_if_small(tiles), "id").repartition(
        "leader", "tile"
    )
    sorted_tiles = tile_texts.sortWithinPartitions(
        "leader", "tile", desc("probe"), expr("id != leader")
    )
    return sorted_tiles.mapInArrow(
        partial(_find_tile_links, similarity), "id long, root long"
    )


def _iter_tiles(
    batches: Batches, similarity: SimilarityThreshold, *columns: str
) -> Iterator[list[tuple]]:
    """Yield each tile's ``columns`` values, then its shingle sets. Rows must be sorted by tile."""

    def iter_rows() -> Iterator[tuple]:
        for batch in text.split_batches(batches):
            hashes, offsets = build_shingle_sets(batch["text"], similarity.words)
            fields = (batch[name].to_pylist() for name in ("leader", "tile", *columns))
            yield from zip(*fields, np.split(hashes, offsets[1:-1]))

    return (
        list(zip(*members))[2:] for _, members in groupby(iter_rows(), itemgetter(0, 1))
    )


def _find_tile_links(similarity: SimilarityThreshold, batches: Batches) -> Batches:
    for probes, labels, shingle_sets in _iter_tiles(
        batches, similarity, "probe", "label"
    ):
        old_labels = np.array(labels)
        new_labels = merge_linked(shingle_sets, old_labels, sum(probes), similarity)
        if (changed := new_labels != old_labels).any():
            yield pa.record_batch(
                {"id": old_labels[changed], "root": new_labels[changed]}
            )


def _count_links(
    members: DataFrame,
    duplicates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityThreshold,
) -> DataFrame:
    """Return ``(id, n_links)`` for the first document of each distinct set that has a link.

    Each pair of pieces in a neighbourhood forms a tile. Documents that share several leaders are
    counted under the smallest, which avoids materializing and deduplicating a list of pairs.
    """
    duplicate_counts = duplicates.groupBy(col("original").alias("id")).agg(
        count("*").alias("n_links")
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("leader")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    piece_assignments = members.join(duplicate_counts, "id", "left").withColumns(
        {
            "meetings": collect_list("leader").over(preceding_window),
            "piece": expr("pmod(xxhash64(id), pieces)"),
        }
    )
    candidates = texts.join(
        count_and_broadcast_if_small(members.select("id")), "id", "left_semi"
    )
    # Join texts once per neighbourhood, before replicating them to its tiles.
    tiles = (
        piece_assignments.join(candidates.dropDuplicates(["id"]), "id")
        .withColumn("other", expr("explode(sequence(0, pieces - 1))"))
        .selectExpr(
            "leader",
            "least(piece, other) * pieces + greatest(piece, other) AS tile",
            "int(sign(piece - other)) AS side",
            "id",
            "coalesce(n_links, 0) + 1 AS copies",
            "meetings",
            "text",
        )
    )
    sorted_tiles = tiles.repartition("leader", "tile").sortWithinPartitions(
        "leader", "tile", "side"
    )
    tile_counts = sorted_tiles.mapInArrow(
        partial(_count_tile_links, similarity), "id long, n_links long"
    )
    totals = (
        tile_counts.unionByName(duplicate_counts)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return materialize(totals, "counts")


def _count_tile_links(similarity: SimilarityThreshold, batches: Batches) -> Batches:
    tiles = _iter_tiles(batches, similarity, "side", "id", "copies", "meetings")
    for sides, ids, copy_counts, prior_leaders, shingle_sets in tiles:
        prior_leaders = [np.array(leaders, np.int64) for leaders in prior_leaders]
        n_left = sides.count(-1) if sides[0] else None
        counts = count_linked(
            shingle_sets, np.array(copy_counts), prior_leaders, n_left, similarity
        )
        if (has_links := counts > 0).any():
            yield pa.record_batch(
                {"id": np.array(ids)[has_links], "n_links": counts[has_links]}
            )
