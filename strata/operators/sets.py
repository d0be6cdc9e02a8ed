"""Set operations: stacking sources by name or by position."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Stack by column name; a column absent on one side is null there. Duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack by position (all inputs share one layout). Duplicates stay."""
    return reduce(lambda a, b: a.union(b), dfs)
