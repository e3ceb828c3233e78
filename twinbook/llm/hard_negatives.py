"""Hard negatives for contrastive training: rows of another label that an anchor scores almost like its own.

Anchors are compared with every row in tiles of exact integer products, multiplied
by Strassen's recursion.  Each task keeps a sorted heap of the best rows of every
anchor and merges it with each new tile; Spark merges the heaps of all tasks.  A
first pass finds the anchors' positives, whose scores set the windows in which a
second pass looks for negatives.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import Row

from twinbook.llm.common import checkpoint_dir, stored
from twinbook.llm.vectors import is_whole, matrix

#: Integer steps per unit of an entry.
STEPS = 256
#: Anchors that are sent to all tasks at once; more of them take further passes.
ANCHORS = 1 << 13
#: Anchors and rows in a tile.
TILE = (1 << 9, 1 << 11)
#: Sides of a product up to this length are not divided further.
LEAF = 16
#: Largest score: a hundred times it still fits in 64 bits.
LARGEST = (1 << 63) // 100


def padded(a: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """A matrix with zeros added up to the given size."""
    return np.pad(a, ((0, rows - a.shape[0]), (0, columns - a.shape[1]))) if a.shape != (rows, columns) else a


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices by seven products of halves instead of eight.

    Sides of odd length get a row or column of zeros.  Additions that leave the
    range of int64 wrap around and come back, so the result is exact if it fits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    r, i, c = -(-rows // 2), -(-inner // 2), -(-columns // 2)
    a, b = padded(a, 2 * r, 2 * i), padded(b, 2 * i, 2 * c)
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = product(a11 + a22, b11 + b22)
    lower, upper = product(a21 + a22, b11), product(a11 + a12, b22)
    right, left = product(a11, b12 - b22), product(a22, b21 - b11)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = both + left - upper + product(a12 - a22, b21 + b22)
    out[:r, c:] = right + upper
    out[r:, :c] = lower + left
    out[r:, c:] = both - lower + right + product(a21 - a11, b11 + b12)
    return out[:rows, :columns]


class Heap(NamedTuple):
    """The best rows of many slots: sorted by slot, then the highest score, then the smallest key."""
    slot: np.ndarray
    score: np.ndarray
    key: np.ndarray


EMPTY = Heap(*(np.zeros(0, np.int64),) * 3)


def merged(size: int, *heaps: Heap) -> Heap:
    """The best ``size`` rows of every slot of some heaps; a row that several hold counts once."""
    slot, score, key = map(np.concatenate, zip(*heaps))
    order = np.lexsort((key, ~score, slot))                   # ~score falls as the score rises
    slot, score, key = slot[order], score[order], key[order]
    new = np.ones(len(slot), bool)
    new[1:] = (np.diff(slot) != 0) | (np.diff(score) != 0) | (np.diff(key) != 0)
    slot, score, key = slot[new], score[new], key[new]
    rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
    return Heap(slot[rank < size], score[rank < size], key[rank < size])


class Search(NamedTuple):
    """What to look for: anchors, and for each of them one or more windows of scores."""
    keys: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray                     # anchors x windows
    high: np.ndarray
    same_label: bool
    size: int

    def part(self, start: int) -> Search:
        """The search for one tile of anchors."""
        rows = slice(start, start + TILE[0])
        return self._replace(**{k: getattr(self, k)[rows] for k in ("keys", "labels", "vectors", "low", "high")})


def search_tile(search: Search, heap: Heap, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Heap:
    """Merge the heap of one tile of anchors with the rows of one tile."""
    width = max(search.vectors.shape[1], vectors.shape[1])
    scores = product(padded(search.vectors, len(search.keys), width), padded(vectors, len(keys), width).T)
    fits = (search.labels[:, None] == labels) == search.same_label
    fits &= search.keys[:, None] != keys
    windows = search.low.shape[1]
    low = search.low.ravel().copy()
    slots, counts = np.unique(heap.slot, return_counts=True)
    last = np.cumsum(counts) - 1
    full = counts == search.size                              # only better rows can enter a full slot
    low[slots[full]] = np.maximum(low[slots[full]], heap.score[last[full]])
    found = [heap]
    for window, (least, most) in enumerate(zip(low.reshape(-1, windows).T, search.high.T)):
        anchor, row = np.nonzero(fits & (scores >= least[:, None]) & (scores <= most[:, None]))
        found.append(Heap(anchor * windows + window, scores[anchor, row], keys[row]))
    return merged(search.size, *found)


def best_rows(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows of every window: ``slot`` (anchor times windows plus window), ``rank``, ``score``, ``key``."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        parts = [own.part(start) for start in range(0, len(own.keys), TILE[0])]
        heaps = [EMPTY] * len(parts)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE[1]):
                tile = batch.slice(start, TILE[1])
                keys, labels = tile.column(0).to_numpy(), tile.column(1).to_numpy()
                vectors = exact(tile.column(2))
                heaps = [search_tile(p, h, keys, labels, vectors) for p, h in zip(parts, heaps)]
        for i, heap in enumerate(heaps):
            first = i * TILE[0] * own.low.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(heap.slot + first), pa.array(heap.score), pa.array(heap.key)],
                                             names=["slot", "score", "key"])

    # Rows that several tasks hold have one rank, so they count once here too.
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "key")
    return rows.mapInArrow(run, "slot long, score long, key long").withColumn("rank", F.dense_rank().over(order)).where(
        F.col("rank") <= search.size).dropDuplicates(["slot", "rank"])


def exact(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as integers small enough for exact scores."""
    widest = int(np.diff(vectors.offsets.to_numpy()).max(initial=1)) or 1
    return matrix(vectors, STEPS, int((LARGEST / widest) ** 0.5))


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), key: str = "vec_id", label: str = "label",
         vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its best positives, the best rows of another label within a window.

    A score is the inner product of two vectors, each entry c as floor(256 * c).
    Higher scores come first, ties by the smaller ``key``.  An anchor's positives
    are its best ``positives`` other rows of its label; its negatives score
    between ``window`` percent of the positive.  Fewer are returned where there
    are fewer, none where a window is empty.  Columns: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.

    Rows with a null key, label or vector or with a null or non-finite entry take
    no part; shorter vectors count as ending in zeros.  A repeated row counts
    once.  Of different anchors with one key the smallest by label and vector counts.
    The anchors are compared in blocks of fixed size, each with all rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"), anchors.alias("anchor")).where(
        F.col("key").isNotNull() & F.col("label").isNotNull() & is_whole("vector"))
    queries = stored(rows.where("anchor").groupBy("key").agg(
        F.min(F.struct("label", "vector")).alias("of")).select("key", "of.label", "of.vector"), "anchors")
    path = f"{checkpoint_dir(spark)}/hard-negatives-{uuid.uuid4().hex}"
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in batched(queries.toLocalIterator(), ANCHORS):
        search = positives_of(block, positives)
        ranked = best_rows(rows.drop("anchor"), search).collect()    # at most ``positives`` rows an anchor
        near = np.zeros((2, len(block), positives), np.int64)        # keys and scores
        low, high = np.ones((len(block), positives), np.int64), np.zeros((len(block), positives), np.int64)
        for r in ranked:
            near[:, r.slot, r.rank - 1] = r.key, r.score
            low[r.slot, r.rank - 1] = -(-window[0] * r.score // 100)
            high[r.slot, r.rank - 1] = window[1] * r.score // 100
        found = best_rows(rows.drop("anchor"), search._replace(low=low, high=high, same_label=False, size=negatives))
        slots = spark.createDataFrame(
            [(r.slot * positives + r.rank - 1, block[r.slot].key, r.key, r.score) for r in ranked],
            "slot long, anchor_id long, positive_id long, positive_score long")
        found.join(slots, "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("key").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def positives_of(block: tuple[Row, ...], size: int) -> Search:
    """The search for the best other rows of each anchor's label, whatever their score."""
    everything = np.full((len(block), 1), np.iinfo(np.int64).max)
    return Search(np.array([a.key for a in block]), np.array([a.label for a in block]),
                  exact(pa.array([a.vector for a in block], pa.list_(pa.float64()))),
                  -everything, everything, True, size)
