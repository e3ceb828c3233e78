"""Which keys occur more than once in a corpus, told by two Bloom filters of fixed size.

One filter holds the keys seen once, the other those seen again.  Each task
fills its own pair; the pairs are merged block by block.  A key that occurs twice
is always in the second filter.  A key that occurs once may be there too, the
more often the fuller the filters are: callers confirm suspects exactly, so a
full filter costs time and never results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinbook.llm.common import mix, slices, texts_of

#: Bytes of a filter that are merged and sent together.
BLOCK = 1 << 15


class Repeats(NamedTuple):
    """The filter of keys seen again, and how many keys there were in all."""
    again: np.ndarray
    hashes: int
    total: int

    def suspects(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may occur more than once."""
        return _held(self.again, _places(keys, len(self.again), self.hashes))


def _places(keys: np.ndarray, size: int, hashes: int) -> np.ndarray:
    """The bits of each key in a filter of ``size`` bytes: hashes x keys."""
    step = mix(keys ^ np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)
    return np.stack([mix(keys + np.uint64(i) * step) & np.uint64(8 * size - 1) for i in range(hashes)])


def _held(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _put(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, (places >> np.uint64(3)).ravel(),
                     np.left_shift(1, places & np.uint64(7)).astype(np.uint8).ravel())


def find_repeats(docs: DataFrame, keys: Callable[[list[bytes]], np.ndarray], size: int,
                 hashes: int = 2) -> Repeats:
    """The repeated ones among the 64-bit ``keys`` of all texts, in filters of ``size`` bytes.

    ``size`` is a power of two of at least BLOCK; it bounds what the driver and
    every task hold.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again, total = np.zeros(size, np.uint8), np.zeros(size, np.uint8), 0
        for batch in batches:
            for part in slices(batch):
                found, count = np.unique(keys(texts_of(part)), return_counts=True)
                places = _places(found, size, hashes)
                _put(again, places[:, (count > 1) | _held(once, places)])
                _put(once, places)
                total += int(count.sum())
        filled = np.flatnonzero(once.reshape(-1, BLOCK).any(axis=1))
        for block in filled:
            span = slice(block * BLOCK, (block + 1) * BLOCK)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()), "total": pa.array([total if block == filled[0] else 0], pa.int64()),
                "once": [once[span].tobytes()], "again": [again[span].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, again = (np.frombuffer(row[c], np.uint8) for c in ("once", "again"))
                own = merged.setdefault(row["block"], [np.zeros(BLOCK, np.uint8), np.zeros(BLOCK, np.uint8), 0])
                own[1] |= again | (own[0] & once)
                own[0] |= once
                own[2] += row["total"]
        for block, (_, again, total) in merged.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "total": [total],
                                              "again": [again.tobytes()]})

    filled = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        fill, "block int, total long, once binary, again binary")
    rows = filled.repartition("block").mapInArrow(merge, "block int, total long, again binary").toLocalIterator()
    again, total = np.zeros(size, np.uint8), 0
    for row in rows:
        again[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["again"], np.uint8)
        total += row["total"]
    return Repeats(again, hashes, total)
