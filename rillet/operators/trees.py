"""Trees stored as parent-child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import pin


def tree_levels(nodes: DataFrame, node: str = "node_id", parent: str = "parent_id", position: str = "position", value: str = "node_value") -> DataFrame:
    """Node ids and values of every tree, per root and depth, left to right.

    Level by level from the roots (null parent): each step joins the current frontier to the
    children table, carrying the root, the depth and the path of positions from the root.
    Nodes whose parent chain never reaches a root are never reached. The number of steps is
    the depth of the deepest tree. The edges are written once, partitioned by parent, so a level
    shuffles only its own nodes; each level is written too. No level is broadcast, as each would
    pass whole through the driver.
    """
    n = pin(nodes.dropDuplicates([node]))
    edges = n.where(F.col(parent).isNotNull()).select(
        F.col(parent).alias("_p"), F.col(node).alias("_n"), F.col(position).alias("_pos"), F.col(value).alias("_v")
    )
    edges = pin(edges.repartition("_p"))
    frontier = n.where(F.col(parent).isNull()).select(
        F.col(node).alias("root_id"), F.col(node).alias("_n"), F.lit(0).alias("depth"),
        F.array().cast("array<int>").alias("_path"), F.col(value).alias("_v"),
    )
    levels = [frontier]
    while True:
        nxt = frontier.hint("shuffle_hash").join(edges.withColumnRenamed("_n", "_c").withColumnRenamed("_v", "_cv"), frontier["_n"] == edges["_p"]).select(
            "root_id", F.col("_c").alias("_n"), (F.col("depth") + 1).alias("depth"),
            F.concat("_path", F.array(F.col("_pos"))).alias("_path"), F.col("_cv").alias("_v"),
        )
        nxt = pin(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    allrows = levels[0]
    for lv in levels[1:]:
        allrows = allrows.unionByName(lv)
    grouped = allrows.groupBy("root_id", "depth").agg(F.sort_array(F.collect_list(F.struct("_path", "_n", "_v"))).alias("_s"))
    return grouped.select(
        "root_id", F.col("depth").cast("int").alias("depth"),
        F.col("_s._n").alias("node_ids"), F.col("_s._v").alias("node_values"),
    )
