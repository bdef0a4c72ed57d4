"""Connected components by iterative graph contraction, using joins and aggregations.

Every step is materialized. This truncates the lineage, tolerates executor loss, and gives each join plain table
inputs, so Spark can split skewed keys. The neighbours of a high-degree node are only ever aggregated with a minimum,
which is partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from waferlens.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, ``root``, given edges between ``a`` and ``b``.

    Roots themselves are omitted. In each iteration, every node takes its smallest neighbour as its parent, and the
    resulting trees are contracted into the nodes of the next iteration. The node count halves at least every two
    iterations.
    """
    edges = scratch.materialize(edges.select("a", "b").filter("a != b"))
    roots = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("root")
        )
        parents = resolve_roots(parents, scratch)
        edges = scratch.materialize(
            relabel(relabel(edges, "a", parents), "b", parents).filter("a != b")
        )
        roots = scratch.materialize(compose_root_mappings(roots, parents))
    return roots


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are left unchanged."""
    joined = df.join(
        roots.toDF("old_label", "new_label"), col(column) == col("old_label"), "left"
    )
    return joined.withColumn(column, coalesce("new_label", column)).drop(
        "old_label", "new_label"
    )


def compose_root_mappings(roots: DataFrame, next_roots: DataFrame) -> DataFrame:
    """Return the node-to-root mapping after applying a further contraction, ``next_roots``."""
    return relabel(roots, "root", next_roots).unionByName(next_roots)


def resolve_roots(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each ``node`` of a forest to its root by pointer jumping, which halves the depth per iteration.

    In the input, the ``root`` column holds each node's parent.
    """
    parents = scratch.materialize(parents)
    while True:
        grandparents = scratch.materialize(
            relabel(parents.withColumn("parent", col("root")), "root", parents)
        )
        parents = grandparents.drop("parent")
        if grandparents.filter("root != parent").isEmpty():
            return parents
