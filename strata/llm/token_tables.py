"""Token ids as Parquet list columns, in document order, for selective reads.

Ids lie in a dictionary-encoded list column, document numbers and counts in
delta-encoded columns, in row groups of a chosen size with page indexes. A
reader that wants counts never touches the ids, and one that wants some
documents reads only their pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import new_folder
from strata.llm.tokens import encoder, share_tokenizer, tokenizer_file

END_ID = 2
ROW_GROUP_BYTES = 32 * 2**20
PAGE_ROWS = 500
BATCH_IDS = 4_000_000
STORED = "part int, doc_id long, part_start long, n_tokens long, tokens array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Write the token ids of every document to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document is its whole text's ids (none for a null or empty text) and then
    ``end_id``. Null ids come first; rows with the same id are ordered by text.
    Parts are numbered in the same order as their documents.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(lambda batches: _encode(batches, shared, end_id), STORED).write
     .option("parquet.writer.version", "v2")  # delta encoding where no dictionary is used
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .option("compression", "zstd")
     .parquet(path))


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Read stored documents: ``doc_id``, ``start`` (ids before it in the whole corpus), ``n_tokens`` and ``tokens``.

    A range of ids is pushed down to row groups and pages.
    """
    table = spark.read.schema(STORED).parquet(path)
    # One row per part: how many ids the parts before it hold.
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"))
    if first_id is not None:
        table = table.where(F.col("doc_id") >= first_id)
    if last_id is not None:
        table = table.where(F.col("doc_id") <= last_id)
    # Without the hint Spark shuffles all tokens before it sees how few parts there are.
    return table.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize and store the ``documents`` table, then describe each document as read back from the files."""
    path = new_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))
    return token_checksums(read_tokens(spark, path))


def _encode(batches: Iterator[pa.RecordBatch], shared, end_id: int):
    encode, part, start = encoder(shared).ids, TaskContext.get().partitionId(), 0
    end = np.uint32(end_id)
    for batch in batches:
        docs, ids, waiting = [], [], 0
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            docs.append(doc)
            ids.append(np.append(encode(text.as_py()), end))
            waiting += len(ids[-1])
            if waiting > BATCH_IDS:
                yield _rows(part, docs, start, ids)
                docs, ids, start, waiting = [], [], start + waiting, 0
        if docs:
            yield _rows(part, docs, start, ids)
            start += waiting


def _rows(part: int, docs: list[int], start: int, ids: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)])
    tokens = pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids).view(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(docs), part, np.int32)), pa.array(docs, pa.int64()), pa.array(start + ends[:-1]),
         pa.array(np.diff(ends)), tokens], ["part", "doc_id", "part_start", "n_tokens", "tokens"])


def _checksums(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        tokens = batch["tokens"]
        ids, ends = tokens.values.to_numpy(zero_copy_only=False), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])
