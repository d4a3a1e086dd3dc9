"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.llm.corpus import staged
from hazardline.operators.joins import join_many_to_one


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the minimum id in its component.

    The number of iterations is logarithmic in the longest path length. No step increases the edge count, a node's
    neighbours are only ever aggregated to their minimum, and high-degree nodes are salted.
    """
    src_col, dst_col = id_pairs.columns
    edges = id_pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = edges.filter("node != root")
    while True:
        edges = staged(_small_star(staged(_large_star(edges))))
        if _is_star_forest(edges):
            return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges)
    min_ids = adjacency.groupBy("centre").agg(
        F.expr("min(least(centre, neighbour)) AS root")
    )
    larger_neighbours = adjacency.filter("neighbour > centre")
    return join_many_to_one(larger_neighbours, min_ids, ["centre"], "inner").selectExpr(
        "neighbour AS node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_ids = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = join_many_to_one(edges, min_ids, ["node"], "inner")
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.expr("count(*) AS degree"), F.expr("min(neighbour) AS least"))
    )
    return degrees.filter("least < centre AND degree > 1").isEmpty()
