"""Path resolution for parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbi.operators.joins import Lookup, join_lookup


def resolve_paths(items: DataFrame) -> DataFrame:
    """Follow ``parent_id`` from each ``item_id`` to its root, building a slash-separated ``item_name`` path.

    Adds ``state`` (``rooted``, ``orphan`` or ``cycle``) and, for rooted items, ``root_id``, ``depth`` and
    ``path``. Uses pointer jumping: each iteration merges an unresolved item's path with that of its furthest known
    ancestor, so it takes O(log depth) iterations. Once an iteration resolves nothing, all remaining items lead
    into a cycle.
    """
    is_root = F.col("parent_id").isNull()
    # While an item is unresolved ("open"), its root_id is the next ancestor to look up.
    paths_df = items.withColumns(
        {
            "state": F.when(is_root, "rooted").otherwise("open"),
            "root_id": F.coalesce("parent_id", "item_id"),
            "depth": F.when(is_root, 0).otherwise(1),
            "path": F.col("item_name"),
        }
    )
    is_unresolved = F.col("state") == "open"
    prev_unresolved_count = None
    while True:
        path_lookup = Lookup.of(paths_df, open=F.count_if(is_unresolved))
        paths_df = path_lookup.rows
        if path_lookup.metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = path_lookup.metrics["open"]
        extended_df = _join_ancestors(paths_df.where(is_unresolved), path_lookup)
        paths_df = (
            paths_df.where(~is_unresolved)
            .unionByName(extended_df)
            .hint("rebalance", "item_id")
        )
    is_rooted = F.col("state") == "rooted"
    return paths_df.select(
        *items.columns,
        F.when(is_unresolved, "cycle").otherwise(F.col("state")).alias("state"),
        *(
            F.when(is_rooted, F.col(name)).alias(name)
            for name in ("root_id", "depth", "path")
        ),
    )


def _join_ancestors(unresolved_df: DataFrame, path_lookup: Lookup) -> DataFrame:
    ancestors = path_lookup.select(
        F.col("item_id").alias("root_id"),
        F.struct("state", "root_id", "depth", "path").alias("above"),
    )
    return (
        join_lookup(unresolved_df, ancestors, ["root_id"], "left")
        .withColumns(
            {
                "state": F.coalesce("above.state", F.lit("orphan")),
                "root_id": F.col("above.root_id"),
                "depth": F.col("depth") + F.col("above.depth"),
                "path": F.concat("above.path", F.lit("/"), "path"),
            }
        )
        .drop("above")
    )
