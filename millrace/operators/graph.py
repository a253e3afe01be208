"""Iterative graph operators that converge in a logarithmic number of iterations, even on long chains.

Each iteration is written to the shared checkpoint directory, so query plans stay short and a lost
executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import join_materialized
from millrace.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each child node in a forest of ``(node, parent)`` edges.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the distance covered.
    """
    paths = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(True).alias("climbing"),
    )
    paths = materialize(paths, "paths")
    while not paths.filter("climbing").isEmpty():
        ancestor_paths = paths.toDF("root", "next_root", "next_depth", "next_climbing")
        extended = join_materialized(
            paths.filter("climbing"), ancestor_paths, ["root"], "node"
        ).select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.coalesce("next_climbing", F.lit(False)).alias("climbing"),
        )
        paths = materialize(extended.unionByName(paths.filter("NOT climbing")), "paths")
    return paths.drop("climbing")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through the materialized ``(value, label)`` pairs in ``labels``, keeping unmatched values."""
    labelled = join_materialized(
        df, labels.toDF(column, "_label"), [column], F.struct(*df.columns)
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected edges ``(a, b)``, using the minimum node as the component id.

    The minimum node itself has no row. Each iteration links every node to its minimum neighbour, if that
    is smaller, and contracts the resulting trees to their roots, until no edge connects two trees.
    """
    components = edges.toDF("node", "component").limit(0)
    while True:
        oriented = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = materialize(
            oriented.filter(F.col("a") != F.col("b")).distinct(), "edges"
        )
        if edges.isEmpty():
            return components
        parent_edges = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parent_edges).select(
            "node", F.col("root").alias("component")
        )
        components = materialize(
            relabel(components, "component", roots).unionByName(roots), "components"
        )
        edges = relabel(relabel(edges, "a", roots), "b", roots)
