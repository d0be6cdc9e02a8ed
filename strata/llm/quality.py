"""Quality rules for documents, with line frequencies across the documents of a host.

Rules on a document's own words come first. Then boilerplate goes: lines that
stand in many different documents of one host are removed, and documents that
mostly consist of such lines are rejected. A group of near duplicates, as found
by :mod:`strata.llm.near_duplicates`, counts as one document, so that copying
alone makes no line boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.storage import discard, stored
from strata.llm.words import shingles, word_hashes

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in repeated three-word windows
LINE_WORDS = 5  # shorter lines repeat by chance
LINE_DOCUMENTS = 10  # a line in at least so many different documents of a host is boilerplate
MAX_REMOVED = 0.5  # share of a document's words in removed lines
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
DIGITS = bytes.maketrans(b"123456789", b"000000000")
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED,
                    line_documents: int = LINE_DOCUMENTS, max_removed: float = MAX_REMOVED) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; others are
    ignored. Null and empty texts have no words and fail. Null hosts form one
    host. ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them repeated. ``removed_lines`` are the numbers (from
    0) of boilerplate lines; a document with more than ``max_removed`` of its
    words in them is not kept. Repeated rows are judged alike.
    ``row_key`` identifies a row by id and text.
    """
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"),
                       F.coalesce(F.concat(F.lit("h"), F.col(host).cast("string")), F.lit("")).alias("host"),
                       F.xxhash64("doc_id", text).alias("row_key"))
    counted = stored(rows.mapInArrow(_count, f"doc_id long, row_key long, host string, {COUNTS}, words_key long, "
                                             "lines array<struct<hash: long, line: int, words: int>>"), "line-counts",
                     compression="zstd")
    lines = counted.select("row_key", "host", "words_key", F.explode("lines").alias("l")).select("row_key", "host", "words_key", "l.*")
    # First per text, then per line: no task sees all rows of a frequent line.
    common = stored(_often(lines, "words_key", line_documents), "common-lines")
    groups = _copies(rows, lines.join(common.select("hash").distinct(), "hash", "left_semi"))
    found = lines.drop("words_key").join(common, ["host", "hash"])
    frequent = stored(_often(found.join(groups, "row_key"), "group", line_documents), "frequent-lines")
    removed = (found.join(frequent, ["host", "hash"]).groupBy("row_key")
               .agg(F.collect_set(F.struct("line", "words")).alias("removed")))
    words = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["words"]), F.lit(0))
    judged = counted.drop("lines", "words_key", "host").join(removed, "row_key", "left").withColumns({
        "base_failed": (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")),
        "removed_words": words, "removed_lines": F.coalesce(F.col("removed.line"), F.array().cast("array<int>"))})
    kept = ~F.col("base_failed") & (F.col("removed_words") <= max_removed * F.col("n_words"))
    return judged.select("doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "base_failed", kept.alias("kept"),
                         "removed_words", "removed_lines", "row_key")


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, without their boilerplate lines, in the columns of ``docs``.

    ``n_chars``, if there, is the new text's length. Null and empty texts go. Repeated rows are all kept or all
    dropped, and an empty table stays empty.
    """
    verdicts = judge_documents(docs, **limits).where("kept").select("row_key", "removed_lines").distinct().hint("merge")
    # The input's columns stay in a struct, so that none of them can clash with those added here.
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", F.col("text").cast("string")).alias("row_key"))
    lines = F.split("doc.text", "\n", -1)
    text = F.when(F.size("removed_lines") == 0, F.col("doc.text")).otherwise(F.array_join(
        F.filter(lines, lambda line, i: ~F.array_contains("removed_lines", i)), "\n"))
    cleaned = rows.join(verdicts, "row_key").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table, with its sources as hosts."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row_key")


def _often(lines: DataFrame, document: str, least: int) -> DataFrame:
    """The lines of each host that stand in at least ``least`` documents, told apart by the column ``document``."""
    return (lines.select("host", "hash", document).distinct().groupBy("host", "hash").agg(F.count("*").alias("documents"))
            .where(F.col("documents") >= least).select("host", "hash"))


def _copies(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The near-duplicate ``group`` of each row that holds one of ``lines``; only these rows are compared."""
    texts = stored(rows.join(lines.select("row_key").distinct(), "row_key", "left_semi")
                   .select(F.col("row_key").alias("doc_id"), F.col("text").cast("string").alias("text")), "line-texts", compression="zstd")
    groups = stored(near_duplicate_groups(texts).select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
                    .distinct(), "line-groups")
    discard(texts)
    return groups


def _count(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        found = [_measure(text.as_py() or b"") for text in batch["text"]]
        counts, lines = zip(*found) if found else ((), ())
        columns = [pa.array(x, pa.int64()) for x in zip(*counts)] if counts else [pa.array([], pa.int64())] * 6
        kind = pa.list_(pa.struct([("hash", pa.int64()), ("line", pa.int32()), ("words", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"], batch["host"], *columns, pa.array(lines, kind)],
            ["doc_id", "row_key", "host", *[c.split()[0] for c in COUNTS.split(", ")], "words_key", "lines"])


def _measure(text: bytes) -> tuple[tuple[int, ...], list[tuple[int, int, int]]]:
    """The counts of a text with a key of its words, and its distinct longer lines."""
    words = word_hashes(text)
    windows = shingles(words, 3)
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[where] > 1)
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[starts + i] = True
    words_key = xxhash.xxh3_64_intdigest(words.tobytes()) - 2**63
    seen, n_dup, lines = set(), 0, {}
    for i, line in enumerate(text.split(b"\n")):
        parts = line.split()
        if not parts:
            continue
        n_dup += line in seen
        seen.add(line)
        if len(parts) >= LINE_WORDS:
            hashed = xxhash.xxh3_64_intdigest(b" ".join(parts).lower().translate(DIGITS)) - 2**63
            lines[hashed, i] = len(parts)
    letters = text.translate(None, SPACES + CONTINUED)
    counts = (len(words), len(letters), len(text) - len(text.translate(None, SYMBOLS)), n_dup, int(repeated.sum()), words_key)
    return counts, [(h, i, n) for (h, i), n in lines.items()]
