"""Tell the language of a text by hyperdimensional profiles.

Every letter has a random vector of -1 and 1. A run of three letters is bound
into one vector: the letters' vectors, each permuted once more than the next,
multiplied element by element. A text's vector is the sum over all its runs, a
language's prototype the sum over all its texts; the prototype with the largest
cosine to a text names its language.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"  # the language code for undetermined
SLICE = 2**20  # characters taken at a time
RUNS = 4096  # runs bound at a time
TEXTS = 256  # texts compared at a time
LETTER_BITS = 21  # of a Unicode code point


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def letter_runs(text: str) -> Iterator[np.ndarray]:
    """The runs of three letters of a whole text, slice by slice; what lies between words counts as one letter."""
    before = np.zeros(1, np.int64)
    for start in range(0, len(text), SLICE):
        part = unicodedata.normalize("NFC", text[start:start + SLICE]).lower()
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        points = np.concatenate([before, np.where(_is_letter()[points], points, 0), *[[0]] * (start + SLICE >= len(text))])
        points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
        if len(points) > 2:
            yield points[:-2] << 2 * LETTER_BITS | points[1:-1] << LETTER_BITS | points[2:]
        before = points[-2:]


@functools.lru_cache(20_000)
def _letter_vector(point: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(point).integers(0, 2, dimensions, np.int8) * 2 - 1


def run_vectors(runs: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind the letters of each run."""
    bound = np.ones((len(runs), dimensions), np.int8)
    for place in range(3):
        letters, which = np.unique(runs >> (2 - place) * LETTER_BITS & (1 << LETTER_BITS) - 1, return_inverse=True)
        bound *= np.stack([np.roll(_letter_vector(int(p), dimensions), 2 - place) for p in letters])[which]
    return bound


def _bundles(texts: Iterable[tuple[int, str]], groups: int, dimensions: int) -> np.ndarray:
    """The sum of the run vectors of each group; ``texts`` are pairs of a group and a text."""
    total, waiting, size = np.zeros((groups, dimensions)), [], 0

    def add() -> None:
        runs, which = np.unique(np.concatenate([found for _, found in waiting]), return_inverse=True)
        group = np.repeat([g for g, _ in waiting], [len(found) for _, found in waiting])
        counts = np.bincount(group * len(runs) + which, minlength=groups * len(runs)).reshape(groups, -1).astype(np.float32)
        for start in range(0, len(runs), RUNS):
            total[:] += counts[:, start:start + RUNS] @ run_vectors(runs[start:start + RUNS], dimensions).astype(np.float32)
        waiting.clear()

    for group, text in texts:
        for found in letter_runs(text):
            waiting.append((group, found))
            size += len(found)
            if size >= SLICE:
                add()
                size = 0
    if waiting:
        add()
    return total


def language_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """The languages of all ``labelled`` texts and their prototypes, one row each.

    ``labelled`` needs ``text`` and ``lang``; rows without either are ignored. Only one vector a language is collected.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, group = np.unique(batch["lang"].to_numpy(zero_copy_only=False), return_inverse=True)
            sums = _bundles(zip(group, (t.as_py() for t in batch["text"])), len(langs), dimensions)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(sums.tolist(), pa.list_(pa.float64()))],
                                             ["lang", "vector"])

    texts = labelled.where("text is not null and lang is not null").select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    parts = texts.mapInArrow(bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("i", "x"))
    sums = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("i", "x"))).alias("v")).select("lang", "v.x").orderBy("lang").collect()
    return [r.lang for r in sums], np.array([r.x for r in sums]).reshape(len(sums), dimensions)


def predict_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """One row per document with ``lang_pred`` and ``score``, the cosine to that language's prototype (0 if negative).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text that is null or has no letter, or any text
    if no language is known, is ``und`` with a score of 0. Ties go to the language that sorts first, and repeated rows
    get the same answer.
    """
    scaled = _unit(prototypes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                vectors = _bundles(((i, t.as_py() or "") for i, t in enumerate(batch["text"])), batch.num_rows, scaled.shape[1])
                cosines = _unit(vectors) @ scaled.T
                known = vectors.any(axis=1) & bool(languages)
                best = cosines.argmax(axis=1) if languages else known
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(
                    [languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()), pa.array(
                    [min(1.0, max(0.0, float(c[b]))) if k else 0.0 for c, b, k in zip(cosines, best, known)], pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        compare, "doc_id long, lang_pred string, score double")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no prototype learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn the languages of three quarters of the ``documents`` table and predict that of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    predicted = predict_languages(docs, *language_prototypes(docs.where(~held_out(F.col("doc_id")))))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
