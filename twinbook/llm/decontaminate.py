"""Finding benchmark passages in training documents, and removing them.

Benchmark texts are cut into windows of consecutive words.  Their hashes form a
table that every task gets; each document's windows are looked up there and then
compared word by word, so a hit is never a hash collision.  The benchmark is
broadcast in blocks of bounded size.  Each block has a scan of its own, which is
stored before the next one starts: a large benchmark takes time instead of memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import map_texts, mix, read_table, stored

#: A word: letters and digits of ASCII, and every other character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of benchmark text in one broadcast block.
BLOCK_BYTES = 8 << 20
#: The number of every word that the benchmark does not have.
UNKNOWN = -1


class Windows(NamedTuple):
    """The different windows of one length, by hash: where each stands, and which items hold it."""
    hashes: np.ndarray
    places: np.ndarray
    #: Window ``i`` is in the items ``owners[bounds[i]:bounds[i + 1]]``.
    bounds: np.ndarray
    owners: np.ndarray
    #: Whether any window's hash starts with these bits.
    starts: np.ndarray


class Table(NamedTuple):
    """The windows of a block of the benchmark, by length."""
    vocabulary: dict[bytes, int]
    numbers: np.ndarray
    items: list[str | None]
    windows: dict[int, Windows]


def window_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word numbers that start at each place."""
    count = max(0, len(numbers) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + numbers[i:i + count].astype(np.uint64)
    return mix(out)


def first_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The leading bits of hashes, as places in ``starts``."""
    return (hashes >> np.uint64(65 - len(starts).bit_length())).astype(np.int64)


def same_words(one: np.ndarray, at: np.ndarray, other: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Which windows ``one[at:at + size]`` equal ``other[places:places + size]``."""
    same = np.ones(len(at), bool)
    for i in range(size):
        same &= one[at + i] == other[places + i]
    return same


def window_table(items: list[tuple[str, str | None]], window: int) -> Table:
    """The different windows of all items.

    An item with fewer words than a window is one window of its own length; an
    item without words has none.
    """
    vocabulary: dict[bytes, int] = {}
    texts = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall((text or "").encode().lower())],
                      np.int32) for _, text in items]
    lengths = np.array([len(t) for t in texts], np.int64)
    numbers = np.concatenate([np.zeros(0, np.int32), *texts])
    begins, windows = np.cumsum(lengths) - lengths, {}
    for size in np.unique(np.minimum(lengths, window)).tolist():
        own = np.flatnonzero(np.minimum(lengths, window) == size)
        if not size:
            continue
        count = lengths[own] - size + 1
        owner = np.repeat(own, count)
        place = np.repeat(begins[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        hashes = window_hashes(numbers, size)[place]
        order = np.argsort(hashes, kind="stable")
        hashes, owner, place = hashes[order], owner[order], place[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | ~same_words(numbers, place[1:], numbers, place[:-1], size)]
        first = np.flatnonzero(new)
        starts = np.zeros(1 << max(10, (8 * len(first)).bit_length()), bool)
        starts[first_bits(hashes[first], starts)] = True
        windows[size] = Windows(hashes[first], place[first], np.r_[first, len(place)], owner.astype(np.int32), starts)
    return Table(vocabulary, numbers, [item for item, _ in items], windows)


def find_hits(texts: list[bytes], table: Table) -> tuple[list[int], list[np.ndarray], list[list[str]]]:
    """Per text: how many words it has, which of them lie inside a benchmark window, and those windows' items."""
    found = [WORD.findall(text.lower()) for text in texts]
    counts = [len(words) for words in found]
    begins = np.cumsum([0, *(n + 1 for n in counts)])          # an unknown word ends each text
    numbers = np.full(begins[-1], UNKNOWN, np.int32)
    for words, begin in zip(found, begins.tolist()):
        numbers[begin:begin + len(words)] = np.fromiter(map(table.vocabulary.get, words, repeat(UNKNOWN)), np.int32,
                                                        len(words))
    edges, items = np.zeros(len(numbers) + 1, np.int32), [set() for _ in texts]
    for size, own in table.windows.items():
        hashes = window_hashes(numbers, size)
        at = np.flatnonzero(own.starts[first_bits(hashes, own.starts)])
        low = np.searchsorted(own.hashes, hashes[at])
        count = np.searchsorted(own.hashes, hashes[at], side="right") - low
        which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        same = same_words(numbers, at, table.numbers, own.places[which], size)
        at, which = at[same], which[same]
        edges[at] += 1
        edges[at + size] -= 1
        text = np.searchsorted(begins, at, side="right") - 1
        for t, w in set(zip(text.tolist(), which.tolist())):
            items[t].update(own.owners[own.bounds[w]:own.bounds[w + 1]].tolist())
    hit = np.cumsum(edges) > 0
    return (counts, [np.flatnonzero(hit[begin:begin + n]) for begin, n in zip(begins.tolist(), counts)],
            [sorted({table.items[i] for i in own} - {None}) for own in items])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's rows in blocks of BLOCK_BYTES (or one longer item), one at a time; at least one block."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len((text or "").encode())
    yield block


def scan(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """All columns of ``docs`` with the benchmark hits of every row's whole text.

    Adds ``n_words``, ``hits`` (the numbers of the words that lie inside a
    benchmark window), ``items`` (ids of the items hit, as sorted strings) and
    ``contaminated`` (at least a twentieth of the words are hit).  Columns of
    those names are replaced.  A null or empty text has no words and is clean;
    against an empty benchmark every text is.  An item without an id hits words
    but is not listed in ``items``.  Repeated rows each get their own result.
    """
    context = docs.sparkSession.sparkContext
    keep = [c for c in docs.columns if c not in ("n_words", "hits", "items", "contaminated")]
    shared = None

    def union(*columns: str) -> Column:
        return F.array_sort(F.array_distinct(F.concat(*columns)))

    for block in benchmark_blocks(benchmark):
        earlier = ["hits", "items"] if shared else []
        if shared:                                             # one table at a time in a task's memory
            docs = stored(docs, "benchmark-hits")
            shared.unpersist()
        shared = context.broadcast(window_table(block, window))
        docs = map_texts(docs, lambda texts, shared=shared: find_hits(texts, shared.value),
                         "n_words long, `new hits` array<int>, `new items` array<string>", keep=keep + earlier)
        docs = docs.select(*[F.col(f"`{c}`") for c in keep], "n_words", *[
            union(c, f"new {c}").alias(c) if earlier else F.col(f"new {c}").alias(c) for c in ("hits", "items")])
    n_hit = F.size("hits")
    return docs.withColumn("contaminated", (n_hit > 0) & (20 * n_hit >= F.col("n_words")))


def cut_hits(scanned: DataFrame) -> DataFrame:
    """The scanned documents with every hit word cut out of the text.

    What stands between two words that are both hit goes too; other text stays
    as written.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, hits: pd.Series) -> pd.Series:
        def one(text, hits):
            if text is None or not len(hits):
                return text
            data, gone, last = text.encode(), set(hits), None
            kept, at = [], 0
            for n, word in enumerate(WORD.finditer(data.lower())):
                if n in gone:
                    kept.append(b"" if last == n - 1 else data[at:word.start()])
                    at, last = word.end(), n
            return b"".join([*kept, data[at:]]).decode()
        return pd.Series([one(t, h) for t, h in zip(text, hits)], dtype=object)

    return scanned.withColumn("text", cut("text", "hits"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth is benchmark text, unchanged."""
    names = [c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)]
    clean = scan(docs.toDF(*names), benchmark).where(~F.col("contaminated"))
    return clean.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
