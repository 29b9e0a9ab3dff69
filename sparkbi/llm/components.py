"""Connected components by iterative graph contraction (Łącki et al., 2018).

No task has to collect an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.workspace import materialize_with_metrics


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` to the ``root`` of its component, given edges with endpoints ``a`` and ``b``.

    Each iteration merges every node into its minimum neighbour. Nodes are ordered by hash so that even a long chain
    converges in a logarithmic number of iterations. A root may have no row of its own.
    """
    roots = Lookup(
        edges.selectExpr("a AS node", "b AS root").limit(0), is_small=True, metrics={}
    )
    while True:
        distinct_edges = (
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(distinct_edges, count=F.count("*"))
        if not metrics["count"]:
            return roots
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, root)"
        )
        new_roots = Lookup.of(
            neighbours.groupBy("node").agg(
                F.min_by("root", F.xxhash64("root")).alias("root")
            )
        )
        edges = replace_with_roots(
            replace_with_roots(edges, "a", new_roots), "b", new_roots
        )
        roots = (
            Lookup.of(replace_with_roots(roots.rows, "root", new_roots))
            if roots.metrics
            else new_roots
        )


def replace_with_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return (
        join_lookup(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("_root", column))
        .drop("_root")
    )
