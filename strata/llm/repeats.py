"""Remove passages that repeat across documents, found through Burrows-Wheeler transforms.

Texts are dealt so that equal 50-byte strings meet: each string goes with its
smallest 32-byte gram under a hash, its anchor, and only anchors found in
several places are looked into. A task builds the transforms of several shards
of strings and radix-sorts the suffixes of all shards together, by one character
per round, until those with the same first 50 bytes form intervals. The smallest
document in an interval keeps the string.

Documents travel in chunks, and each chunk sends an anchor or string once,
however many of its documents hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import BASE, mix

LENGTH = 50
GRAM = 32  # long enough that unrelated texts rarely share one
CHUNK_BYTES = 4 * 2**20
BUCKET_BYTES = 16 * 2**20
MERGE_BYTES = 2**20
SHARDS = 4
REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeats(docs: DataFrame, keep_texts: bool = False) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, with the kept bytes if asked.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A byte
    goes if a 50-byte string over it also starts in a document with a smaller
    id, judged on the texts as given. Null texts are empty, null ids count as
    -1 here and stay null in the result, and rows with the same id never remove from each other.
    ``keep_texts`` adds ``kept`` (binary: a cut may fall inside a character).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    chunks = stored(docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        _chunk, "chunk long, doc_ids array<long>, ends array<int>, text binary"), "chunks", compression="none")
    size = chunks.agg(F.sum(F.element_at("ends", -1).cast("long"))).first()[0] or 0
    buckets = max(size // BUCKET_BYTES, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    anchors = chunks.mapInArrow(lambda batches: _anchors(batches, buckets), "bucket long, chunk long, anchors binary")
    shared = stored(anchors.groupBy("bucket").applyInArrow(_shared, "bucket long, chunk long, anchors binary"), "anchors", compression="zstd")
    wanted = shared.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "anchors")).alias("anchors"))
    strings = chunks.join(wanted, "chunk").select("chunk", "doc_ids", "ends", "text", "anchors").mapInArrow(
        lambda batches: _strings(batches, buckets),
        "bucket long, chunk long, anchors binary, lengths binary, strings binary, places binary")
    spans = stored(strings.groupBy("bucket").applyInArrow(_repeated, "chunk long, spans binary"), "spans", compression="zstd")
    found = spans.groupBy("chunk").agg(F.collect_list("spans").alias("spans"))
    return chunks.join(found, "chunk", "left").select("doc_ids", "ends", "text", "spans").mapInArrow(
        lambda batches: _cut(batches, keep_texts), REMOVED + ", kept binary" * keep_texts)


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def _packed(data: bytes) -> bytes:
    """Compressed bytes, with their length in front."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _chunk(batches: Iterator[pa.RecordBatch]):
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def row():
        ends = np.cumsum([len(t) for t in texts]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array(
            [ends], pa.list_(pa.int32())), pa.array([_packed(b"".join(texts))], pa.binary())], ["chunk", "doc_ids", "ends", "text"])

    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield row()
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield row()


def _anchor_runs(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: their anchor, document (by number), first and last start."""
    n = len(text) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, int, int, int))
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    grams = len(text) - GRAM + 1
    least = eight[:grams]
    for at in range(8, GRAM, 8):
        least = least * np.uint64(BASE) + eight[at:at + grams]
    least = mix(least)
    width, span = 1, LENGTH - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate([[0], ends[:-1]])
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    inside = np.arange(n) + LENGTH <= ends[doc]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])]))
    last = np.append(new[1:], n) - 1
    keep = inside[new]
    return least[new][keep], doc[new][keep], new[keep], last[keep]


def _by_bucket(anchors: np.ndarray, buckets: int):
    """Each bucket among some anchors with the numbers of its anchors."""
    bucket = (anchors >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(bucket[part[0]]), part


def _short(anchors: np.ndarray) -> np.ndarray:
    """Enough of an anchor within its bucket; the lowest bit is free. Two that fall together only cost a comparison."""
    return anchors.astype(np.uint32) & ~np.uint32(1)


def _anchors(batches: Iterator[pa.RecordBatch], buckets: int):
    """Each chunk's distinct anchors; the lowest bit says whether several of its documents hold one."""
    for batch in batches:
        for chunk, ends, text in zip(batch["chunk"].to_pylist(), batch["ends"], batch["text"]):
            anchors, doc, _, _ = _anchor_runs(_unpacked(text.as_py()), ends.values.to_numpy())
            order = np.argsort(anchors, kind="stable")
            anchors, doc = anchors[order], doc[order]
            first = np.flatnonzero(np.diff(anchors, prepend=anchors[:1] + np.uint64(1)))
            if len(first):
                several = np.maximum.reduceat(doc, first) != np.minimum.reduceat(doc, first)
                sent = _short(anchors[first]) | several.astype(np.uint32)
                rows = [(b, chunk, sent[part].tobytes()) for b, part in _by_bucket(anchors[first], buckets)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["bucket", "chunk", "anchors"])


def _shared(table: pa.Table) -> pa.Table:
    """Tell each chunk which of its anchors are also elsewhere."""
    found = [np.frombuffer(a.as_py(), np.uint32) for a in table["anchors"]]
    together = np.concatenate(found)
    values, at, times = np.unique(together >> np.uint32(1), return_inverse=True, return_counts=True)
    several = times > 1
    several[at[together & np.uint32(1) == 1]] = True
    keep = np.split(several[at], np.cumsum([len(f) for f in found])[:-1])
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "anchors": pa.array(
        [(f[k] & ~np.uint32(1)).tobytes() for f, k in zip(found, keep)], pa.binary())})


def _strings(batches: Iterator[pa.RecordBatch], buckets: int):
    """The strings at shared anchors, each once per chunk, with their places."""
    for batch in batches:
        for chunk, ids, ends, text, shared in zip(*(batch[c] for c in ("chunk", "doc_ids", "ends", "text", "anchors"))):
            text, ids = _unpacked(text.as_py()), np.array([-1 if i is None else i for i in ids.as_py()], np.int64)
            anchors, doc, first, last = _anchor_runs(text, ends.values.to_numpy())
            wanted = {x["bucket"]: np.sort(np.frombuffer(x["anchors"], np.uint32)) for x in shared.as_py()}
            short, rows = _short(anchors), []
            for bucket, part in _by_bucket(anchors, buckets):
                here = wanted[bucket]
                if not len(here):
                    continue
                part = part[here[np.minimum(np.searchsorted(here, short[part]), len(here) - 1)] == short[part]]
                known: dict[bytes, int] = {}
                of = [known.setdefault(text[a:b], len(known)) for a, b in zip(first[part].tolist(), (last[part] + LENGTH).tolist())]
                own = np.zeros(len(known), np.uint32)
                own[of] = short[part]
                places = np.stack([np.array(of), first[part], doc[part]]).astype(np.int32).tobytes() + ids.tobytes()
                rows.append((bucket, chunk.as_py(), own.tobytes(), np.array([len(k) for k in known], np.int32).tobytes(),
                             _packed(b"".join(known)), len(of).to_bytes(8, "little") + _packed(places)))
            if rows:
                kinds = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                 ["bucket", "chunk", "anchors", "lengths", "strings", "places"])


def _places(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, start and document id of every place."""
    n, data = int.from_bytes(data[:8], "little"), _unpacked(data[8:])
    string, start, doc = np.frombuffer(data, np.int32, 3 * n).reshape(3, n)
    return string, start, np.frombuffer(data, np.int64, offset=12 * n)[doc]


def _repeated(table: pa.Table) -> pa.Table:
    """The spans to remove from each chunk, for the strings of one bucket."""
    known: dict[bytes, int] = {}
    of = []
    for lengths, strings in zip(table["lengths"], table["strings"]):
        strings, ends = _unpacked(strings.as_py()), np.cumsum(np.frombuffer(lengths.as_py(), np.int32)).tolist()
        of.append(np.array([known.setdefault(strings[a:b], len(known)) for a, b in zip([0, *ends], ends)], np.int64))
    places = [_places(p.as_py()) for p in table["places"]]
    anchor, smallest = np.zeros(len(known), np.uint32), np.full(len(known), np.iinfo(np.int64).max)
    for strings, own, (at, _, doc) in zip(of, table["anchors"], places):
        anchor[strings] = np.frombuffer(own.as_py(), np.uint32)
        np.minimum.at(smallest, strings[at], doc)
    texts = list(known)
    sizes = np.array([len(t) for t in texts], np.int64)
    # A string alone at its anchor is compared with no other: all documents that hold a part of it hold it whole.
    order = np.argsort(anchor, kind="stable")
    holder: dict[int, np.ndarray] = {}
    lowest, highest, waiting, size = smallest.copy(), smallest.copy(), [], 0
    groups = [g for g in np.split(order, np.flatnonzero(np.diff(anchor[order])) + 1) if len(g) > 1]
    for i, group in enumerate(groups):
        waiting += group.tolist()
        size += int(sizes[group].sum())
        if size > MERGE_BYTES or i == len(groups) - 1:
            for string, docs in zip(waiting, first_holders([texts[i] for i in waiting], smallest[waiting])):
                lowest[string], highest[string] = docs.min(), docs.max()
                if lowest[string] < highest[string]:
                    holder[string] = docs
            waiting, size = [], 0
    spans = []
    for strings, (at, start, doc) in zip(of, places):
        string = strings[at]
        whole = highest[string] < doc
        found = [np.stack([start[whole], start[whole] + sizes[string[whole]]], 1)]
        for i in np.flatnonzero(~whole & (lowest[string] < doc)).tolist():
            gone = np.flatnonzero(np.diff(holder[string[i]] < doc[i], prepend=False, append=False))
            found.append(start[i] + np.stack([gone[::2], gone[1::2] - 1 + LENGTH], 1))
        spans.append(np.concatenate(found).astype(np.int32).tobytes())
    return pa.table({"chunk": table["chunk"], "spans": pa.array(spans, pa.binary())})


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A shard's Burrows-Wheeler transform: the character before each suffix, in suffix order, and the suffix's place.

    Every string ends in a 0 that sorts before all bytes. Suffixes are ordered
    by their first 14 characters; :func:`first_holders` sorts them anew by 50.
    """
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + 1
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    text[ends] = 0
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))  # characters before the string's end
    padded, key = np.append(text, np.zeros(14, np.uint16)).astype(np.int64), np.zeros(len(text) + 7, np.int64)
    for i in range(7):
        key = key << 9 | padded[i:i + len(key)]
    # No character after an end counts.
    cut = lambda keys, n: keys & (np.int64(-1) << 9 * (7 - np.clip(n, 0, 7)))
    order = np.lexsort((cut(key[7:], left - 7), cut(key[:-7], left)))
    return np.concatenate([text[-1:], text[:-1]])[order], order


def first_holders(strings: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each 50-byte start in each string, the smallest of ``docs`` among the strings that hold the same 50 bytes."""
    shards = [range(i, len(strings), SHARDS) for i in range(min(SHARDS, len(strings)))]
    parts = [transform([strings[i] for i in shard]) for shard in shards]
    offsets = np.cumsum([0, *[len(order) for _, order in parts[:-1]]])
    rows = np.concatenate([order + offset for (_, order), offset in zip(parts, offsets)]).astype(np.int32)
    before = np.empty(len(rows), np.uint16)  # by the suffix's place
    before[rows] = np.concatenate([characters for characters, _ in parts])
    interval = np.zeros(len(rows), np.int32)
    for _ in range(LENGTH):
        # Every suffix grows by the character before it and moves to where it then belongs. Suffixes that no other equals
        # so far stay alone and need no more rounds.
        characters = before[rows]
        move = np.argsort(characters, kind="stable")
        move = move[np.count_nonzero(characters == 0):]  # a string's start has nothing before it
        characters, rows, interval = characters[move], rows[move] - 1, interval[move]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (characters[1:] != characters[:-1]) | (interval[1:] != interval[:-1])
        equal = ~(new[:-1] & new[1:])
        rows, interval = rows[equal], np.cumsum(new[:-1], dtype=np.int32)[equal]
    holder = np.concatenate([np.repeat(docs[list(shard)], [len(strings[i]) + 1 for i in shard]) for shard in shards])
    if len(rows):
        first = np.flatnonzero(np.diff(interval, prepend=-1))
        holder[rows] = np.repeat(np.minimum.reduceat(holder[rows], first), np.diff(first, append=len(rows)))
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(strings)
    for shard, offset in zip(shards, offsets):
        for i in shard:
            found[i] = holder[offset:offset + len(strings[i]) - LENGTH + 1]
            offset += len(strings[i]) + 1
    return found


def _cut(batches: Iterator[pa.RecordBatch], keep_texts: bool):
    for batch in batches:
        for ids, ends, text, spans in zip(*(batch[c] for c in ("doc_ids", "ends", "text", "spans"))):
            text = _unpacked(text.as_py())
            edges = np.zeros(len(text) + 1, np.int32)
            for found in spans.as_py() or ():
                start, end = np.frombuffer(found, np.int32).reshape(-1, 2).T
                np.add.at(edges, start, 1)
                np.add.at(edges, end, -1)
            gone, rows, start = np.cumsum(edges[:-1]) > 0, [], 0
            data = np.frombuffer(text, np.uint8)
            for doc, end in zip(ids.as_py(), ends.as_py()):
                out = gone[start:end]
                kept = data[start:end][~out].tobytes()
                rows.append((doc, end - start, int(out.sum()), int(np.diff(out, prepend=False).astype(bool)[out].sum()),
                             hashlib.sha256(kept).hexdigest(), *[kept] * keep_texts))
                start = end
            kinds = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * keep_texts
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in REMOVED.split(", ")] + ["kept"] * keep_texts)
