"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from ledgerloom.llm.frames import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``left`` and ``right``. Each iteration attaches every node to its
    smallest neighbour and contracts the resulting trees, which at least halves the node count
    every two iterations. A node's neighbours are never collected into a single row.
    """
    edges = _canonicalise_edges(edges)
    roots = _compress_paths(_select_parents(edges))
    while True:
        edges = materialise(
            _canonicalise_edges(relabel(relabel(edges, roots, "left"), roots, "right")),
            "links",
        )
        if edges.isEmpty():
            return roots
        roots = merge_roots(roots, _compress_paths(_select_parents(edges)))


def relabel(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined_df = df.join(root_lookup, column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)


def merge_roots(roots: DataFrame, root_updates: DataFrame) -> DataFrame:
    """Update the node-to-root mapping after some of its components have been merged."""
    return materialise(
        relabel(roots, root_updates, "root").unionByName(root_updates), "roots"
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("left") != col("right")).select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )


def _select_parents(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy(col("right").alias("node")).agg(F.min("left").alias("root"))
    return materialise(parents, "hooks")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve every node to its root by pointer jumping, doubling the distance at each step."""
    while True:
        ancestors = relabel(parents.withColumn("parent", col("root")), parents, "root")
        ancestors = materialise(ancestors, "roots")
        parents = ancestors.drop("parent")
        if ancestors.filter(col("root") != col("parent")).isEmpty():
            return parents
