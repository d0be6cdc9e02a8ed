"""Mine hard negatives: vectors of another label that score almost as high as an anchor's positives.

Vectors are packed into R-trees by sorting and tiling: Spark cuts them into
tiles along the coordinate that varies most, and each tile's tree is packed
along the next ones. The least and greatest coordinates of a node bound every
inner product below it, so a search that always opens the node with the highest
bound can leave out nodes outside its score window or below its worst result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.storage import stored

POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)  # a hard negative's score in percent of the positive's
SCALE = 256  # scores are exact on whole multiples of 1 / SCALE
TILE = 4096  # vectors in a tile, about
LEAF, CHILDREN, CUTS = 128, 16, 3
FOUND = "anchor_id long, window_id long, window_score long, other_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: labelled embeddings of finite numbers, scaled and rounded down. Repeats go."""
    item = F.col("embedding").cast("array<double>")
    unusable = F.exists(item, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~unusable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(item, lambda x: F.floor(x * scale).cast("double")).alias("vector")).distinct()


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its ``positives`` best vectors of the same label, the best ``negatives`` of other labels.

    ``vectors`` needs ``vec_id`` (unique), a whole-numbered ``label`` and ``embedding``; other columns are ignored. A
    score is the inner product of the embeddings times ``scale``, rounded down; a negative's must lie in the ``window``,
    in percent of the positive's. Ties go to the smaller id, and repeated rows count once. Rows without label, and null,
    empty or not finite embeddings take no part; embeddings of different length are never compared. The search is exact.
    """
    points = _tiled(stored(whole_vectors(vectors, scale), "whole-vectors"))
    anchors = points.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    bounds = lambda i, score, low, high: F.struct(i.cast("long").alias("id"), score.cast("long").alias("score"),
                                                  low.cast("double").alias("low"), high.cast("double").alias("high"))
    everything = F.array(bounds(F.lit(None), F.lit(None), F.lit("-inf"), F.lit("inf")))
    best = stored(_search(points, anchors.withColumn("windows", everything), positives, True), "positives")
    score = F.col("score")
    windows = best.groupBy("anchor_id").agg(
        F.collect_list(bounds(F.col("other_id"), score, score * window[0], score * window[1])).alias("windows"))
    found = _search(points, anchors.join(windows, "anchor_id"), negatives, False)
    return found.select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
                        F.col("window_score").alias("positive_score"), F.col("score").alias("negative_score"))


def _tiled(points: DataFrame) -> DataFrame:
    """Number tiles of neighbouring vectors along the coordinate that varies most."""
    spread = points.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.var_pop("x").alias("spread"), F.count("*").alias("n")).orderBy(F.desc("spread"), "i").first()
    tiles = 1 + (spread["n"] if spread else 0) // TILE
    along = F.get("vector", F.lit(spread["i"] if spread else 0))
    return stored(points.repartitionByRange(tiles, along, "vec_id").withColumn("tile", F.spark_partition_id()), "tiles")


def _search(points: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best other vectors of each query in each of its windows, among those of its own label or of others.

    Every query visits every tile: in a task, a tile's vectors come first, then the queries one by one.
    """
    tiles = points.agg(F.coalesce(F.max("tile"), F.lit(0))).first()[0]
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(tiles))).alias("tile"), F.lit(True).alias("asks"),
                           F.col("anchor_id").alias("vec_id"), "label", "vector", "windows")
    held = points.select("tile", F.lit(False).alias("asks"), "vec_id", "label", "vector",
                         F.lit(None).cast(queries.schema["windows"].dataType).alias("windows"))
    found = (held.unionByName(asked).repartition("tile").sortWithinPartitions("tile", "asks", "vec_id")
             .mapInArrow(lambda batches: _answers(batches, k, same_label), FOUND))
    rank = F.row_number().over(W.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _answers(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    tile, held, trees = None, [], {}
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, labels, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label", "asks"))
        numbers, ends = batch["vector"].flatten().to_numpy(), np.cumsum(batch["vector"].value_lengths().to_numpy())
        windows, rows = batch["windows"], []
        for i, (own_tile, start, end) in enumerate(zip(batch["tile"].to_pylist(), [0, *ends], ends)):
            if own_tile != tile:
                tile, held, trees = own_tile, [], {}
            vector = numbers[start:end]
            if not asks[i]:
                held.append((ids[i], labels[i], vector.copy()))
                continue
            if held:
                lengths = {len(v) for *_, v in held}
                trees = {n: PackedTree(*map(np.array, zip(*[h for h in held if len(h[2]) == n]))) for n in lengths}
                held = []
            if len(vector) in trees:
                own = windows[i].as_py()
                results = trees[len(vector)].search(vector, [(w["low"], w["high"]) for w in own], k, ids[i], labels[i], same_label)
                rows += [(ids[i], w["id"], w["score"], other, int(score)) for w, found in zip(own, results) for score, other in found]
        names = [c.split()[0] for c in FOUND.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)


class PackedTree:
    """An R-tree over whole-numbered vectors, packed level by level without gaps."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = _tile_order(vectors, np.argsort(-vectors.var(axis=0), kind="stable")[:CUTS], np.arange(len(ids)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), CHILDREN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, query: np.ndarray, windows: list[tuple[float, float]], k: int, own_id: int, own_label: int,
               same_label: bool) -> list[list[tuple[float, int]]]:
        """The ``k`` best (score, id) in each window of scores in percent, of the query's own label or of others."""
        low, high = np.array(windows, float).reshape(-1, 2).T
        least = low.copy()  # a result must reach this, in percent
        best: list[list[tuple[float, int]]] = [[] for _ in windows]
        queue: list[tuple[float, int, int]] = []

        def enter(level: int, start: int, end: int) -> None:
            products = np.stack([query * box[start:end] for box in self.levels[level]])
            uppers, lowers = 100 * products.max(axis=0).sum(axis=1), 100 * products.min(axis=0).sum(axis=1)
            open_to = (uppers[:, None] >= least) & (lowers[:, None] <= high)
            for node in np.flatnonzero(open_to.any(axis=1)):
                heapq.heappush(queue, (-uppers[node], level, start + int(node)))

        enter(len(self.levels) - 1, 0, 1)
        while queue and -queue[0][0] >= least.min():
            _, level, node = heapq.heappop(queue)
            if level:
                enter(level - 1, node * CHILDREN, (node + 1) * CHILDREN)
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            allowed = ((self.labels[rows] == own_label) == same_label) & (ids != own_id)
            fits = allowed[:, None] & (100 * scores[:, None] >= least) & (100 * scores[:, None] <= high)
            for w in np.flatnonzero(fits.any(axis=0)):
                found = [(float(scores[i]), int(ids[i])) for i in np.flatnonzero(fits[:, w])]
                best[w] = sorted(best[w] + found, key=lambda x: (-x[0], x[1]))[:k]
                if len(best[w]) == k:
                    least[w] = max(low[w], 100 * best[w][-1][0])
        return best


def _tile_order(vectors: np.ndarray, along: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sort by the first coordinate, cut into slabs, and go on with the others in each slab."""
    if not len(along) or len(rows) <= LEAF:
        return rows
    rows = rows[np.argsort(vectors[rows, along[0]], kind="stable")]
    slabs = np.ceil((len(rows) / LEAF) ** (1 / len(along)))
    size = int(np.ceil(len(rows) / slabs / LEAF)) * LEAF
    return np.concatenate([_tile_order(vectors, along[1:], rows[i:i + size]) for i in range(0, len(rows), size)])
