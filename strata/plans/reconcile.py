"""Checks run before and after loads: ambiguous merges and the like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ambiguous_line_matches(stored: DataFrame, source: DataFrame, key: str = "detalle_id",
                           audit: str = "fecha_actualizacion") -> DataFrame:
    """Line ids stored once or more that two or more source rows carry.

    ``identical`` tells whether those source rows are equal in every column
    but the audit time (a line landed twice) or differ (conflicting versions).
    """
    compared = [c for c in source.columns if c != audit]
    per_key = (source.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.count(F.lit(1)).alias("source_rows"),
                    F.count_distinct(F.struct(*[F.col(c) for c in compared if c != key]))
                    .alias("_versions"))
               .where(F.col("source_rows") >= 2))
    return (per_key.join(stored.select(key).distinct(), key, "left_semi")
            .select(key, "source_rows", (F.col("_versions") == 1).alias("identical")))
