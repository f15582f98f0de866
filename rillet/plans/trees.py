"""Category trees by level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators.trees import tree_levels
from rillet.session import checkpoint_root, read_table


def category_tree_levels(spark: SparkSession, base: str) -> DataFrame:
    """Node values of each category tree by depth, left to right."""
    checkpoint_root(spark)
    return tree_levels(read_table(spark, base, "category_tree"))
