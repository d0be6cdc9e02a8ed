"""Count the tokens of each document in flat token files that have no index.

A flat file is nothing but token ids, each document ended by a separator id.
Tasks search fixed-size blocks of it for separators with vector operations. A
document that crosses blocks is stitched together afterwards by a prefix scan
over one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.tokens import encoder, share_tokenizer, tokenizer_file

SEPARATOR = 50256
BLOCK_IDS = 2**19
BLOCK = "file string, block int, ids binary"


def count_tokens(blocks: DataFrame, separator: int = SEPARATOR, id_bytes: int = 2,
                 names: str | None = None) -> DataFrame:
    """One row per document of the flat files whose ``blocks`` are given.

    ``blocks`` holds ``file``, ``block`` (its number in the file) and ``ids``
    (little-endian unsigned ids of ``id_bytes`` bytes); other columns are
    ignored and null blocks are empty. Returns ``file``, ``ordinal`` (the
    document's number in the file, from 0), ``start`` (ids of the file before
    it, separators included) and ``n_tokens`` (its separator left out). Ids
    after a file's last separator form no document. ``names`` may name a
    column with an array of the documents that end in each block; then
    ``doc_id`` says which one a row is.
    """
    named = F.col(names) if names else F.lit(None)
    found = stored(blocks.select("file", "block", "ids", named.cast("array<long>").alias("names")).mapInArrow(
        lambda batches: _search(batches, separator, id_bytes),
        "file string, block int, size long, ends array<int>, names array<long>"), "separators", compression="zstd")
    earlier = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    counts = found.select("file", "block", "size", F.size("ends").alias("n"),
                          F.try_element_at("ends", F.lit(-1)).alias("last"))
    counts = counts.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    carried = counts.select(
        "file", "block", "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("docs_before"),
        # where the document that is open when this block starts began
        F.coalesce(F.max(F.col("before") + F.col("last") + 1).over(earlier), F.lit(0)).alias("open"))
    documents = found.drop("size").join(carried, ["file", "block"]).select("*", F.posexplode("ends").alias("nth", "end"))
    start = F.when(F.col("nth") == 0, F.col("open")).otherwise(
        F.col("before") + F.try_element_at("ends", F.greatest("nth", F.lit(1))) + 1)
    return documents.select(
        *[F.get("names", "nth").alias("doc_id")] * bool(names), "file", (F.col("docs_before") + F.col("nth")).alias("ordinal"),
        start.alias("start"), (F.col("before") + F.col("end") - start).alias("n_tokens"))


def flat_blocks(docs: DataFrame, tokenizer: str, separator: int = SEPARATOR, id_bytes: int = 2,
                block_ids: int = BLOCK_IDS) -> DataFrame:
    """Write documents as flat token files, one per task, in blocks of ``block_ids`` ids.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is just a
    separator. ``doc_ids`` lists the documents that end in each block; it says
    nothing about where.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _flatten(batches, shared, separator, id_bytes, block_ids),
        "file string, block int, ids binary, doc_ids array<long>")
    return stored(blocks, "flat-tokens", compression="zstd")


def read_flat_files(spark: SparkSession, path: str, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Blocks of flat token files that lie at ``path`` (each of at most 2 GB, as Spark reads binary files)."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")
    size = block_ids * id_bytes
    last = F.greatest(F.ceil(F.length("content") / size) - 1, F.lit(0))
    return (files.select("*", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("block"))
            .select("file", "block", F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("ids")))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ``documents`` table as flat token files and count each document's tokens from them."""
    blocks = flat_blocks(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return count_tokens(blocks, names="doc_ids")


def _flatten(batches: Iterator[pa.RecordBatch], shared, separator: int, id_bytes: int, block_ids: int):
    encode, file = encoder(shared).ids, f"part-{TaskContext.get().partitionId():06d}"
    kind, size = f"<u{id_bytes}", block_ids * id_bytes
    end = np.array([separator], kind).tobytes()
    waiting, ended, block = bytearray(), [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            waiting += encode(text.as_py()).astype(kind).tobytes() + end
            while len(waiting) > size:  # the separator, at the very end, lies in a later block
                yield _block(file, block, waiting[:size], ended)
                del waiting[:size]
                ended, block = [], block + 1
            ended.append(doc)
    if waiting:
        yield _block(file, block, waiting, ended)


def _block(file: str, block: int, ids: bytearray, ended: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([file]), pa.array([block], pa.int32()), pa.array([bytes(ids)], pa.binary()),
         pa.array([ended], pa.list_(pa.int64()))], ["file", "block", "ids", "doc_ids"])


def _search(batches: Iterator[pa.RecordBatch], separator: int, id_bytes: int):
    for batch in batches:
        sizes, ends = [], []
        for ids in batch["ids"]:
            found = np.frombuffer(ids.as_py() or b"", f"<u{id_bytes}")
            sizes.append(len(found))
            ends.append(np.flatnonzero(found == separator).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch["file"], batch["block"], pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int32())), batch["names"]],
            ["file", "block", "size", "ends", "names"])
