"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``component``, one row per node that has a link;
    links with a null end are ignored. Each round hangs every node's larger
    neighbours on its smallest one, then its smaller neighbours on theirs. The
    number of rounds grows with the logarithm of the graph, whatever the length
    of its chains, and the loop ends when nothing changes. Minima are
    aggregated, so no task holds all links of a node. Each round's links are
    written to the shared checkpoint folder; only the last two stay there.
    """
    spark = links.sparkSession
    base = f"{shared_dir(spark)}/components/{uuid.uuid4().hex}"

    def store(df: DataFrame, turn: int) -> DataFrame:
        df.write.parquet(f"{base}/{turn}")
        return spark.read.schema(df.schema).parquet(f"{base}/{turn}")

    def drop(turn: int) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{turn}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    ordered = links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, turn = store(ordered, 0), 0
    before, after = None, state(current)
    while after != before:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # larger neighbours of a node hang on the smallest node near it
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        # a node's smaller neighbours, and the node itself, hang on the smallest of them
        small = large.join(least, "a")
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        turn += 1
        current = store(small, turn)
        if turn > 1:
            drop(turn - 2)
        before, after = after, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
