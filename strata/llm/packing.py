"""Pack documents into training sequences of a fixed number of tokens.

Documents are placed by length, and there are no more lengths than a sequence
has tokens. So the packing is planned once on the counts per length: first the
dominance reduction of Martello and Toth fixes sets that no other set with the
same longest member can beat, then best fit places what is left. The plan has
a size bounded by the sequence length, however many documents there are; tasks
look up each piece's place by its length and its number among equal lengths.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.tokens import encoder, share_tokenizer, tokenizer_file

CAPACITY = 2048
END_ID = 0
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its place in a packed sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its text's token ids (none for a null or empty text) and then
    ``end_id``. One longer than ``capacity`` is cut into pieces of exactly
    ``capacity`` tokens, but for the first, which takes the remainder. Repeated
    rows are packed as often as they occur; a null ``doc_id`` stays null.
    ``keep_ids`` adds the token ids (``token_ids``), so that the rows of one
    ``sequence_id`` ordered by ``offset`` spell a training sequence.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    schema = f"{PIECE}, part int, number long" + ", token_ids array<int>" * keep_ids
    pieces = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(lambda batches: _cut(batches, shared, capacity, end_id, keep_ids), schema), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = stored(counts.withColumn("before", F.sum("n").over(
        W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1))), "lengths")
    # At most one row per possible length.
    totals = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(totals, capacity))
    placed = pieces.join(before.drop("n"), ["part", "length"]).select(
        *[c for c in pieces.columns if c not in ("part", "number")],
        (F.col("number") + F.coalesce("before", F.lit(0))).alias("number"))
    out = f"{PIECE}" + ", token_ids array<int>" * keep_ids + ", sequence_id long, offset long"
    return placed.mapInArrow(lambda batches: _place(batches, plan.value), out)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document of the folder's ``documents`` table into 2048-token sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))


def _cut(batches: Iterator[pa.RecordBatch], shared, capacity: int, end_id: int, keep_ids: bool):
    """Tokenize, cut and number the pieces of equal length within this task."""
    encode, part = encoder(shared).ids, TaskContext.get().partitionId()
    seen: Counter = Counter()
    for batch in batches:
        rows, ids = [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            tokens = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
            first = (len(tokens) - 1) % capacity + 1
            for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                start = max(0, end - capacity) if piece else 0
                cut = tokens[start:end]
                rows.append((doc, piece, start, len(cut), zlib.crc32(cut.tobytes()), part, seen[len(cut)]))
                seen[len(cut)] += 1
                if keep_ids:
                    ids.append(cut.view(np.int32))
            if len(rows) >= (2_000 if keep_ids else 20_000):
                yield _batch(rows, ids, keep_ids)
                rows, ids = [], []
        if rows:
            yield _batch(rows, ids, keep_ids)


def _batch(rows: list[tuple], ids: list[np.ndarray], keep_ids: bool) -> pa.RecordBatch:
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
    if keep_ids:
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
        names.append("token_ids")
    return pa.RecordBatch.from_arrays(columns, names)


def _place(batches: Iterator[pa.RecordBatch], plan: dict[str, np.ndarray]):
    """Look up sequence and offset by length and number."""
    for batch in batches:
        length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
        row = np.searchsorted(plan["key"], length << 48 | number, side="right") - 1
        nth, per = number - plan["first"][row], plan["per"][row]
        at = batch.schema.get_field_index("number")
        columns = [c for i, c in enumerate(batch.columns) if i != at]
        columns += [pa.array(plan["sequence"][row] + nth // per), pa.array(plan["offset"][row] + nth % per * length)]
        names = [n for n in batch.schema.names if n != "number"] + ["sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays(columns, names)


def plan_sequences(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as ranges of their numbers.

    A row says: pieces ``first``, ``first + 1``, ... of a length fill ``per``
    places in each of the consecutive sequences from ``sequence`` on, starting
    at ``offset``.
    """
    left = {size: n for size, n in counts.items() if n}
    groups = [*fix_dominant_sets(left, capacity), *best_fit(left, capacity)]
    used: Counter = Counter()
    rows, sequence = [], 0
    for n, content in groups:
        offset = 0
        for size, per in content:
            rows.append((size << 48 | used[size], used[size], per, sequence, offset))
            used[size] += n * per
            offset += size * per
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("key", "first", "per", "sequence", "offset"), table.T.copy()))


def fix_dominant_sets(left: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take out of ``left`` every set that dominates all others with the same longest member.

    A set dominates another when the other's members can be grouped so that each
    group fits in the place of one of its own members; then some best packing
    holds it. Returns groups: a number of equal sequences and their content as
    (length, times).
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for size in sorted(left, reverse=True):
            while left.get(size):
                chosen = _dominant(size, left, capacity)
                if chosen is None:
                    break
                need = Counter(chosen)
                n = min(left[s] // k for s, k in need.items())
                for s, k in need.items():
                    left[s] -= n * k
                    if not left[s]:
                        del left[s]
                fixed.append((n, sorted(need.items(), reverse=True)))
                changed = True
    return fixed


def _dominant(size: int, left: dict[int, int], capacity: int) -> list[int] | None:
    free = capacity - size
    others = {s: n - (s == size) for s, n in left.items() if n > (s == size)}
    smallest: list[int] = []
    for s in sorted(others)[:3]:
        smallest += [s] * min(3 - len(smallest), others[s])
    if not smallest or smallest[0] > free:
        return [size]
    partner = max(s for s in others if s <= free)
    if partner == free or len(smallest) < 2 or sum(smallest[:2]) > free:
        return [size, partner]
    if len(smallest) == 3 and sum(smallest) <= free:
        return None  # four or more may fit: too many sets to compare
    a, b = max(((x, y) for x in others for y in [max((y for y in others if y <= min(x, free - x) and (
        y != x or others[x] > 1)), default=0)] if y), key=lambda p: (sum(p), p[0]))
    if partner >= a + b:
        return [size, partner]
    above = [s for s in sorted(others) if s > b for _ in range(min(2, others[s]))][:2]
    if partner == a and (len(above) < 2 or sum(above) > free):
        return [size, a, b]
    return None


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest first, on counts: each piece goes where the least room stays free."""
    opened: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            free = next((f for f in range(size, capacity) if opened.get(f)), capacity)
            bins, content = opened[free].pop() if free < capacity else (n, [])
            per = min(free // size, n)
            take = min(bins, n // per)
            if bins > take and free < capacity:
                opened[free].append((bins - take, content))
            opened.setdefault(free - per * size, []).append((take, [*content, (size, per)]))
            n -= take * per
    return [group for groups in opened.values() for group in groups]
