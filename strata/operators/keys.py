"""Surrogate keys numbered 1, 2, 3, ... in a sort order, computed in parallel.

A global ``row_number()`` window would pull every row into one task. Here
the rows are range-partitioned on the sort key and sorted within each
partition, then materialised with a reliable checkpoint so the layout can
not change between the two passes. One small aggregate counts the rows of
each partition (one row per partition, a bound set by the partition count,
not the data), a running sum of those counts gives each partition's
offset, and every row's key is its offset plus its place in its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def assign_sequential_ids(df: DataFrame, order_by: Sequence[str], id_col: str,
                          start: int | F.Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start``, ``start + 1``, ... following ``order_by`` ascending.

    The order must be total over the rows (for example a unique name), so
    the same input always gets the same keys, whatever the partitioning.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order_by])
                .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order_by])
                .withColumn("__seq_part", F.spark_partition_id())
                .withColumn("__seq_pos", F.monotonically_increasing_id()))
    laid_out = laid_out.checkpoint(eager=True)
    # One row per partition: bounded by the partition count, never by the data.
    per_part = sorted(laid_out.groupBy("__seq_part")
                      .agg(F.count(F.lit(1)).alias("__seq_n"), F.min("__seq_pos").alias("__seq_first"))
                      .collect())
    offsets, running = [], 0
    for part, count, first in per_part:
        offsets.append((part, running, first))
        running += count
    spark_offsets = spark.createDataFrame(offsets or [(0, 0, 0)],
                                          "__seq_part int, __seq_offset long, __seq_first long")
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    keyed = (laid_out.join(F.broadcast(spark_offsets), "__seq_part")
             .withColumn(id_col, (start_col + F.col("__seq_offset") + F.col("__seq_pos")
                                  - F.col("__seq_first")).cast("long")))
    return keyed.drop("__seq_part", "__seq_pos", "__seq_offset", "__seq_first")


def assign_keys(rows: DataFrame, existing: DataFrame | None, natural_key: str, id_col: str) -> DataFrame:
    """Keys for natural keys not yet in ``existing``, numbered after its largest key.

    Existing rows keep their keys; new ones get ``max + 1, max + 2, ...`` in
    ascending natural-key order (code-point order for text).
    """
    if existing is None:
        return assign_sequential_ids(rows, [natural_key], id_col, start=1)
    new = rows.join(existing.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return assign_sequential_ids(new, [natural_key], id_col, start=int(top) + 1)
