"""Deal documents to storage shards through a weighted hash tree.

A document descends from the regions over a region's racks to a rack's shards.
At each level every child makes a hash draw, scaled by its weight, and the
smallest draw wins. Draws depend on the document and the child alone, so a
change of weights moves documents only into or out of the subtrees it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import stored

# region -> rack -> shard -> weight
Layout = dict[str, dict[str, dict[int, float]]]
SLOT_BUCKETS = 1024


def even_layout(shards: int = 16, racks_per_region: int = 2, shards_per_rack: int = 4) -> Layout:
    """Shards 0, 1, ... of equal weight, filling racks and regions in order."""
    layout: Layout = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        layout.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return layout


def grown_layout(layout: Layout, shard: int, weight: float = 1.0) -> Layout:
    """Add a shard as a region of its own: it draws documents from all shards, and none move between the others."""
    return {**layout, f"region-of-shard{shard}": {f"rack-of-shard{shard}": {shard: weight}}}


def assign_shard(key: Column, layout: Layout) -> Column:
    """The shard of a key under ``layout``. All null keys share one shard."""
    regions = [(name, sum(w for rack in racks.values() for w in rack.values()), F.array(*[
        F.struct(F.lit(f"{name}/{rack}").alias("name"), F.lit(float(sum(shards.values()))).alias("weight"), F.array(*[
            F.struct(F.lit(f"shard{s}").alias("name"), F.lit(float(w)).alias("weight"), F.lit(s).alias("shard"))
            for s, w in shards.items()]).alias("children")) for rack, shards in racks.items()]))
        for name, racks in layout.items()]
    tree = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), children.alias("children"))
                     for name, weight, children in regions])
    rack_level = _descend(tree, key)["children"]
    shard_level = _descend(rack_level, key)["children"]
    return _descend(shard_level, key)["shard"]


def _descend(children: Column, key: Column) -> Column:
    """The child with the smallest exponential draw at the rate of its weight."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / 2.0**53
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_documents(docs: DataFrame, layout: Layout, grown: Layout, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """One row per document with its shard and its slot there, and its shard under the ``grown`` layout.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``size``
    is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum (1 and 0
    for a null text). Slots count from 0 without gaps in every shard; each
    shard is numbered in ``buckets`` parallel ranges. Repeated rows get a slot each.
    """
    text, doc = F.coalesce(F.col("text").cast("string"), F.lit("")), F.col("doc_id")
    placed = stored(docs.select(doc.cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"))
                    .select("*", F.lit("key").alias("law"), assign_shard(doc, layout).alias("shard"),
                            assign_shard(doc, grown).alias("grown_shard"),
                            F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(buckets)).alias("bucket")), "shards")
    before = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(
            W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    nth = F.row_number().over(W.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")) - 1
    return (placed.withColumn("nth", nth).join(before, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("nth") + F.col("before")).alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal the whole ``documents`` table to 16 shards, and show where each document goes when a 17th is added."""
    layout = even_layout(16)
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), layout, grown_layout(layout, 16))
