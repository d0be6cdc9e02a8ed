"""Group near-duplicate documents: bottom-k sketches find candidates, full shingle sets confirm them.

One hash function orders all shingles. A document's sketch holds its smallest
hashes, and documents meet in inverted lists of the sketch values they share.
Only a sketch's rarer half is listed: similar documents share so many values
that they also meet there, while a passage that stands in very many documents
makes no long list. Documents that meet are compared together in one task:
overlaps are counted in inverted lists, the sketch of two documents' union
estimates their similarity, and links are confirmed on full sets, most
promising pairs first. Pairs that are connected already are skipped. So a group of copies gives about as many links as
it has members, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import shingles, word_hashes
from strata.operators.components import connected_components

WORDS = 5
SIMILARITY = 0.85
SKETCH = 32
BLOCK_SHINGLES = 1_000_000  # of the documents compared in one task at a time
BLOCK_CLASSES = 20_000
LEAST_ESTIMATE = 0.5  # linked documents have a higher estimate, but for a chance below one in a million


def shingle_set(text: bytes, n: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; a text of fewer words has one, without words none."""
    words = word_hashes(text, lower=True)
    return np.unique(shingles(words, min(n, len(words)))) if len(words) else words


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, sketch: int = SKETCH) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their sets of five-word shingles (ASCII letters in
    lower case) have at least ``similarity`` of their union in common.
    ``component_id`` is the smallest id that links lead to, and the document
    with that id is ``kept``. Null and empty texts have no shingles and no
    links. Rows that repeat an id share its fate; null ids count as -1.
    Linked documents are found if they share half of their ``sketch`` values: a
    lower ``similarity`` needs more values for the same certainty.
    """
    doc, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.col("text").cast("string")
    rows = docs.select(doc.alias("doc_id"), text.cast("binary").alias("text"))
    sketched = stored(rows.mapInArrow(lambda batches: _sketch(batches, sketch), "doc_id long, n_shingles long, class long, sketch array<long>"), "sketches",
                      compression="zstd")
    # Documents with equal sets form one class; only its first document is compared with others.
    classes = stored(sketched.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("first"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch")),
        "classes", compression="zstd")
    members = _families(classes)
    # A merge join at every size: the members of a large corpus are no table to broadcast.
    texts = members.hint("merge").join(rows.withColumnRenamed("doc_id", "first"), "first").repartition("family", "block").sortWithinPartitions("family", "block")
    links = stored(texts.mapInArrow(lambda batches: _compare(batches, similarity, sketch), "a long, b long"), "links")
    linked = connected_components(links)
    labels = classes.join(linked, F.col("class") == F.col("node"), "left").select(
        "class", "first", F.coalesce("component", "class").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labels.join(smallest, "component").select("class", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return sketched.drop("sketch").join(labels, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _families(classes: DataFrame) -> DataFrame:
    """Which classes are compared with each other: ``family``, ``block``, ``class`` and its ``first`` document.

    The classes in one inverted list belong to the family of the list's
    smallest class. A large family is dealt to blocks, and every two blocks are compared.
    """
    values = classes.select("class", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # Values that no other class has come first in the order of rarity and leave the shorter rest of the listed half.
    ordered = F.sort_array(F.collect_list(F.struct("n", "value")))
    room = F.floor(F.col("k") / 2).cast("int") + 1 - (F.col("k") - F.size("found"))
    listed = stored(values.join(shared, "value").groupBy("class", "k").agg(ordered.alias("found"))
                    .where(room > 0).select("class", F.explode(F.slice("found", F.lit(1), room)["value"]).alias("value")), "lists")
    heads = listed.groupBy("value").agg(F.min("class").alias("family"), F.count("*").alias("n")).where("n > 1")
    members = stored(listed.join(heads, "value").select("family", "class").distinct().join(
        classes.select("class", "first", "n_shingles"), "class"), "families")
    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_CLASSES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (members.join(blocks, "family").select("family", "class", "first", "blocks", own.alias("own"), other.alias("other"))
            .select("family", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("block"), "class", "first"))


def _sketch(batches: Iterator[pa.RecordBatch], sketch: int):
    for batch in batches:
        sizes, names, sketches = [], [], []
        for text in batch["text"]:
            found = shingle_set(text.as_py() or b"")
            sizes.append(len(found))
            # the set's name: equal for equal sets
            names.append(int((found * (found >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
            sketches.append(found[:sketch].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "class", "sketch"])


def _compare(batches: Iterator[pa.RecordBatch], similarity: float, sketch: int):
    """Links between the classes of each block of a family; the rows of a block follow each other."""
    block, held = None, {}
    for batch in batches:
        for *key, name, text in zip(*(batch[c].to_pylist() for c in ("family", "block", "class")), batch["text"]):
            if key != block:
                yield from _links(held, similarity, sketch)
                block, held = key, {}
            if name not in held:
                held[name] = shingle_set(text.as_py() or b"")
    yield from _links(held, similarity, sketch)


def union_estimate(a: np.ndarray, b: np.ndarray, sketch: int) -> float:
    """Estimated similarity of two sets: the share of their union's ``sketch`` smallest values that both hold.

    ``a`` and ``b`` are the sets' own sketches. The estimate is exact if the union has no more values.
    """
    both = np.sort(np.concatenate([a, b]))
    again = both[1:] == both[:-1]
    nth = np.arange(2, len(both) + 1) - np.cumsum(again)  # of the distinct values
    return np.count_nonzero(again & (nth <= sketch)) / min(sketch, len(both) - np.count_nonzero(again))


def _links(sets: dict[int, np.ndarray], similarity: float, sketch: int):
    """Enough confirmed links to connect what is connected among some shingle sets."""
    if len(sets) < 2:
        return
    names, found = list(sets), list(sets.values())
    sizes = np.array([len(s) for s in found])
    held = np.minimum(sizes, sketch)
    owner = np.repeat(np.arange(len(found)), held)
    _, at, n = np.unique(np.concatenate([s[:sketch] for s in found]), return_inverse=True, return_counts=True)
    lists = np.split(owner[np.argsort(at, kind="stable")], np.cumsum(n)[:-1])
    values = np.split(at, np.cumsum(held)[:-1])
    root, links = np.arange(len(found)), []
    for i, own in enumerate(values):
        own = own[n[own] > 1]  # values of one sketch alone add nothing
        if not len(own):
            continue
        shared = np.bincount(np.concatenate([lists[v] for v in own]), minlength=len(found))
        shared[:i + 1] = 0
        others = np.flatnonzero(shared)
        both, size = shared[others], sizes[others]
        # The union's sketch holds at most the shared values. Of small sets the sketches are the sets.
        least = np.where(np.maximum(size, sizes[i]) <= sketch, similarity - 1e-9, LEAST_ESTIMATE)
        likely = ((both >= least * np.minimum(held[i] + held[others] - both, sketch))
                  & (np.minimum(size, sizes[i]) >= similarity * np.maximum(size, sizes[i]) - 1e-9) & (root[others] != root[i]))
        others, least = others[likely], least[likely]
        estimates = np.array([union_estimate(found[i][:sketch], found[j][:sketch], sketch) for j in others.tolist()])
        for k in np.argsort(-estimates, kind="stable").tolist():
            j = others[k]
            if estimates[k] < least[k] or root[i] == root[j]:
                continue
            common = len(np.intersect1d(found[i], found[j], assume_unique=True))
            if 100 * common >= round(100 * similarity) * (sizes[i] + sizes[j] - common):
                root[root == root[j]] = root[i]
                links.append((names[i], names[j]))
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])


def keep_first_copies(docs: DataFrame, similarity: float = SIMILARITY, sketch: int = SKETCH) -> DataFrame:
    """The documents of ``docs`` without near duplicates: of each group only the one with the smallest id stays.

    Documents without words have no duplicates and stay. Rows that repeat an id are all kept or all dropped, null ids
    count as -1, and an empty table stays empty.
    """
    dropped = near_duplicate_groups(docs, similarity, sketch).where("not kept").select("doc_id").distinct().hint("merge")
    # The input's columns stay in a struct, so that none of them can clash with the key.
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"))
    return rows.join(dropped, "doc_id", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the near duplicates of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
