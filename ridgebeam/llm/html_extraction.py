"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each block element and text block is classified as boilerplate, content, or frame (an ancestor of
the article). Pairwise potentials link each node to its parent, so a short line inside the article
is kept while a long comment outside it is dropped. Belief propagation gives each block's
probability of being content. The potentials are learned from labelled pages: rows of ``html`` and
its main ``text``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, size, xxhash64

from ridgebeam.llm import html_tree, text
from ridgebeam.llm.html_layouts import layout_page
from ridgebeam.llm.html_tree import Node
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.tables import (
    column,
    hash_sample_filter,
    configure_python_tasks,
    materialize,
)
from ridgebeam.llm.tree_model import BOILERPLATE, CONTENT, FRAME, TreeModel, Trees
from ridgebeam.runtime import repartition_if_small

MAX_PAGES = 2000
MAX_NODES = 500_000

_NODE_LISTS = ("parent", "depth", "role", "cells", "state")


def generate_layout_pages(spark: SparkSession, n_pages: int = 500) -> DataFrame:
    """Generate synthetic labelled pages covering common site layouts."""
    configure_python_tasks(spark)

    def generate(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            htmls, main_texts = zip(*map(layout_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": list(htmls), "text": list(main_texts)})

    return spark.range(0, n_pages, 1, n_pages // 500 + 1).mapInArrow(
        generate, "html string, text string"
    )


def label_by_markup(
    pages: DataFrame, html_column: str = "html", max_pages: int = 150
) -> DataFrame:
    """Label up to ``max_pages`` pages from a hash-based sample using their ``article`` markup.

    The label is the text of a page's only ``article`` element, excluding any nested boilerplate.
    """
    configure_python_tasks(pages.sparkSession)
    htmls = pages.select(column(html_column).cast("string").alias("html"))
    candidates = htmls.filter(
        hash_sample_filter(xxhash64("html"), max_pages, lit(htmls.count()))
    )
    article_pages = candidates.filter(col("html").contains("<article")).distinct()
    sample = article_pages.orderBy(xxhash64("html")).limit(max_pages)
    return sample.mapInArrow(_extract_marked_articles, "html string, text string")


def fit(
    pages: DataFrame, max_pages: int = MAX_PAGES, max_nodes: int = MAX_NODES
) -> TreeModel:
    """Fit a model on a hash-based sample of labelled pages.

    The sample is capped at ``max_pages`` pages and ``max_nodes`` nodes in total. A text block is
    labelled as content if it matches a line of the page's ``text``. Rows with nulls and duplicate
    rows are dropped. If no pages remain, the returned model never predicts content.
    """
    configure_python_tasks(pages.sparkSession)
    keyed = pages.select(xxhash64("html", "text").alias("key"), "html", "text").dropna()
    schema = "key long, " + ", ".join(f"{name} array<int>" for name in _NODE_LISTS)
    keyed = materialize(keyed.dropDuplicates(["key"]), "pages")
    candidates = keyed.filter(
        hash_sample_filter(keyed.key, max_pages, lit(keyed.count()))
    )
    sample = candidates.orderBy("key").limit(max_pages)
    n_partitions = pages.sparkSession.sparkContext.defaultParallelism
    parsed = materialize(
        sample.repartition(n_partitions).mapInArrow(_label_nodes, schema), "pages"
    )
    sizes = parsed.select("key", size("state").alias("nodes")).toArrow().sort_by("key")
    keys = sizes["key"].to_numpy()[np.cumsum(sizes["nodes"].to_numpy()) <= max_nodes]
    n_buckets = html_tree.FEATURE_CELLS
    n_roles = len(html_tree.ROLES)
    if not len(keys):
        return TreeModel.blank(n_buckets, n_roles)
    table = parsed.filter(col("key") <= int(keys[-1])).toArrow().sort_by("key")
    list_arrays = [table[name].combine_chunks() for name in _NODE_LISTS]
    *columns, states = (values.flatten().to_numpy() for values in list_arrays)
    trees = _build_trees(list_arrays[0].value_lengths().to_numpy(), *columns)
    return TreeModel.fit(trees, states, n_buckets, n_roles)


def extract(pages: DataFrame, model: TreeModel, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's content blocks in document order, one per line.

    A block is kept if its content probability is strictly above 0.5. Character references are
    decoded, and whitespace within a block is collapsed to single spaces. Each page is parsed
    independently and in full, without a shuffle, regardless of length, depth or malformed markup.
    Null or empty pages and pages without an article yield an empty string. An existing ``text``
    column is overwritten.
    """
    configure_python_tasks(pages.sparkSession)
    model_bc = pages.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        chunks = (
            extract_main_texts(model_bc.value, htmls[rows].to_pylist())
            for rows in text.iter_row_slices(htmls)
        )
        return pa.array(chain.from_iterable(chunks), pa.string())

    return repartition_if_small(pages).withColumn(
        "text", extract_text(column(html_column).cast("string"))
    )


def extract_main_texts(model: TreeModel, htmls: Sequence[str | None]) -> list[str]:
    """Extract the main text of each page in a non-empty sequence."""
    pages = [html_tree.parse(html) for html in htmls]
    sizes = np.array([len(nodes) for nodes in pages])
    columns = (
        np.fromiter(chain(*lists), np.int64)
        for lists in zip(*map(_nodes_to_lists, pages))
    )
    content_mask = (
        model.infer(_build_trees(sizes, *columns))[0][:, CONTENT] > 0.5
    ).tolist()
    return [
        "\n".join(
            node.text
            for node, keep in zip(nodes, content_mask[start:end])
            if keep and node.text
        )
        for nodes, (start, end) in zip(pages, pairwise(text.counts_to_offsets(sizes)))
    ]


def label_node_states(nodes: list[Node], lines: Iterable[str]) -> list[int]:
    """Label each node as boilerplate, content or frame, given the lines of the main text.

    The article root is the deepest container that encloses all matching text blocks.
    """
    content_lines = {" ".join(line.split()) for line in lines} - {""}
    hits = [int(node.text in content_lines) for node in nodes]
    for node_idx in range(len(nodes) - 1, 0, -1):
        hits[nodes[node_idx].parent] += hits[node_idx]
    article_idx = max(
        i for i, node in enumerate(nodes) if hits[i] == hits[0] and node.is_container
    )
    return [
        (FRAME if i < article_idx else CONTENT) if n else BOILERPLATE
        for i, n in enumerate(hits)
    ]


def _nodes_to_lists(nodes: list[Node]) -> tuple[list[int], ...]:
    return (
        [max(node.parent, 0) for node in nodes],
        [node.depth for node in nodes],
        [node.role for node in nodes],
        list(chain.from_iterable(html_tree.features(nodes))),
    )


def _build_trees(sizes: np.ndarray, *columns: np.ndarray) -> Trees:
    parent, depth, role, feature_buckets = columns
    tree_offsets = np.repeat(text.counts_to_offsets(sizes)[:-1], sizes)
    return Trees(
        parent + tree_offsets, depth, role, feature_buckets.reshape(len(parent), -1)
    )


def _label_nodes(batches: Batches) -> Batches:
    schema = pa.schema(
        {"key": pa.int64()} | dict.fromkeys(_NODE_LISTS, pa.list_(pa.int32()))
    )
    for batch in filter(len, batches):
        rows = []
        for page in batch.to_pylist():
            nodes = html_tree.parse(page["html"])
            states = label_node_states(nodes, page["text"].split("\n"))
            rows.append((page["key"], *_nodes_to_lists(nodes), states))
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _extract_marked_articles(batches: Batches) -> Batches:
    for html in chain.from_iterable(batch["html"].to_pylist() for batch in batches):
        nodes = html_tree.parse(html)
        is_boilerplate = html_tree.flag_boilerplate(nodes)
        content_ids = {
            i
            for i, node in enumerate(nodes)
            if node.tag == "article" and not is_boilerplate[i]
        }
        if len(content_ids) == 1:
            for node_idx, node in enumerate(nodes):
                if node.parent in content_ids and not is_boilerplate[node_idx]:
                    content_ids.add(node_idx)
            blocks = (nodes[node_idx].text for node_idx in sorted(content_ids))
            yield pa.record_batch(
                {"html": [html], "text": ["\n".join(filter(None, blocks))]}
            )
