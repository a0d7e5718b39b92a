"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ridgebeam.llm.tables import materialize, with_group_aggregates


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Expects edges ``(id, root)`` with ``id > root``. The smallest node of a component has no output
    row. The edge count never grows, and the result of every step is materialized.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _symmetrize_links(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("root").alias("id"), col("id").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_links(edges)
        .groupBy("id")
        .agg(F.min("root").alias("low"), count("*").alias("n"))
    )
    return nodes.filter("low < id AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_links(edges), "id", low=F.min("root")
    ).filter("root > id")
    return materialize(
        neighbours.selectExpr("root AS id", "least(id, low) AS root").distinct(),
        "links",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, "id", low=F.min("root"))
    updated_edges = neighbours.selectExpr(
        "if(root = low, id, root) AS id", "low AS root"
    )
    return materialize(updated_edges.distinct(), "links")
