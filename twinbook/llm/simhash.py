"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Documents are linked if few bits of their fingerprints differ.  Candidates come
from pigeonring filtering (Qin and Xiao, 2018).  A fingerprint is a ring of eight
segments.  If two fingerprints differ in 3 bits at most, then from some segment
on, every chain of consecutive segments stays within its share of the 3 bits: none
in the first two segments, one in the first five.  So the first two and one half
of the next three are equal there, which makes 16 exact keys for a fingerprint.
Fingerprints that share a key are tested chain by chain and last as a whole.

A key that too many fingerprints share is narrowed in the same way: of four equal
parts of its free bits, one must be equal too.  Each time fewer bits are free, so
no group stays large, and none reaches a task before it is small.

Equal fingerprints are one node, and a group of candidates yields the edges of a
spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import map_texts, read_table, stored
from twinbook.llm.components import components

#: Words in a shingle, and the hash function's seed.
SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints may differ, and segments of the ring.
MAX_BITS, SEGMENTS = 3, 8
#: Fingerprints of a group that are compared with each other; larger groups are narrowed.
GROUP = 1 << 13
#: Bits that a ring key leaves free, and hashes whose bits are counted at once.
FREE_BITS, CHUNK = 36, 1 << 16


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """The fingerprint of each text; a text without words has 0."""
    from xxhash import xxh64_intdigest
    hashes, counts = [np.zeros(0, np.uint64)], []
    for text in texts:
        words = text.lower().split()
        size = min(SHINGLE, len(words))
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)))) if size else ()
        hashes.append(np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64))
        counts.append(len(hashes[-1]))
    counts, hashes = np.array(counts, np.int64), np.concatenate(hashes)
    out = np.zeros(len(texts), np.int64)
    some = np.flatnonzero(counts)
    if len(some):
        starts = np.cumsum(counts[some]) - counts[some]
        cuts = np.union1d(starts, np.arange(0, len(hashes), CHUNK))
        sums = []
        for first in range(0, len(hashes), CHUNK):
            bits = np.unpackbits(hashes[first:first + CHUNK].astype(">u8").view(np.uint8)).reshape(-1, 64)
            own = cuts[np.searchsorted(cuts, first):np.searchsorted(cuts, first + CHUNK)]
            sums.append(np.add.reduceat(bits, own - first, axis=0, dtype=np.int64))
        ones = np.add.reduceat(np.concatenate(sums), np.searchsorted(cuts, starts), axis=0)
        out[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(">i8").ravel()
    return out


def ring_keys(fingerprint: Column) -> Column:
    """The keys of which linked fingerprints share one: first segment, half, and 28 equal bits."""
    keys = []
    for start in range(SEGMENTS):
        ring = fingerprint if not start else F.shiftleft(fingerprint, 8 * start).bitwiseOR(
            F.shiftrightunsigned(fingerprint, 64 - 8 * start))
        equal = F.shiftleft(F.shiftrightunsigned(ring, 48), 12)
        for half in range(2):
            next_bits = F.shiftrightunsigned(ring, 36 - 12 * half).bitwiseAND(F.lit(0xFFF))
            keys.append(equal.bitwiseOR(next_bits).bitwiseOR(F.lit((2 * start + half) << 28)))
    return F.array(*keys)


def linked(one: np.uint64, others: np.ndarray, start: int) -> np.ndarray:
    """Which fingerprints differ little enough from one in every chain from a segment on."""
    ring = others ^ one
    if start:
        ring = ring << np.uint64(8 * start) | ring >> np.uint64(64 - 8 * start)
    near = np.arange(len(others))
    for length in range(3, SEGMENTS + 1):
        within = np.bitwise_count(ring[near] >> np.uint64(64 - 8 * length)) <= MAX_BITS * length // SEGMENTS
        near = near[within]
    out = np.zeros(len(others), bool)
    out[near] = True
    return out


def spanning_edges(group: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Edges that connect what the links between a group's fingerprints connect."""
    edges, rest, reached = [], group, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        near = linked(one, rest, start)
        edges += [(one, other) for other in rest[near]]
        reached += list(rest[near])
        rest = rest[~near]
    return edges


def link_groups(members: DataFrame) -> DataFrame:
    """Edges (a, b) between the linked fingerprints ``node`` of each group.

    ``start`` is the group's first segment.  Groups are read in order, so a task
    holds one group at most.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                end = held.shape[1]
            else:
                held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
                end = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            cuts = np.r_[0, np.flatnonzero(np.diff(held[:2, :end]).any(axis=0)) + 1, end]
            edges = []
            for i in np.flatnonzero(np.diff(cuts) > 1):
                nodes = np.unique(held[2, cuts[i]:cuts[i + 1]].view(np.uint64))
                edges += spanning_edges(nodes, int(held[1, cuts[i]]))
            if edges:
                pairs = np.array(edges, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            held = held[:, end:]

    return (members.select("group", F.col("start").cast("long"), "node").repartition("group")
            .sortWithinPartitions("group", "start").mapInArrow(link, "a long, b long"))


def narrowed(members: DataFrame, free: int) -> DataFrame:
    """Each member in four smaller groups, of which two linked fingerprints share one.

    The last ``free`` bits of ``rest`` may still differ within a group, in 3
    places at most: of four parts, one is equal.  It leaves ``rest``.
    """
    width = free // 4
    parts = []
    for low in range(0, 4 * width, width):
        part = F.shiftright("rest", low).bitwiseAND(F.lit((1 << width) - 1))
        rest = F.shiftleft(F.shiftright("rest", low + width), low).bitwiseOR(
            F.col("rest").bitwiseAND(F.lit((1 << low) - 1)))
        parts.append(F.struct(F.xxhash64("group", F.lit(low), part).alias("group"), rest.cast("long").alias("rest")))
    return members.select("node", "start", F.explode(F.array(*parts)).alias("part")).select("node", "start", "part.*")


def link_fingerprints(nodes: DataFrame, most: int = GROUP) -> DataFrame:
    """Edges (a, b) that connect all linked fingerprints of the column ``node``, each of which occurs once."""
    ring = F.expr("shiftleft(node, 8 * start) | shiftrightunsigned(node, 64 - 8 * start)")
    other = F.expr("shiftrightunsigned(ring, 24 + 12 * half) & 4095")
    members = nodes.select("node", F.explode(ring_keys(F.col("node"))).alias("group")).withColumns({
        "start": F.shiftright("group", 29).cast("int"),
        "half": F.shiftright("group", 28).bitwiseAND(F.lit(1)).cast("int")}).withColumn("ring", ring).select(
            "node", "start", "group", F.shiftleft(other, 24).bitwiseOR(F.col("ring").bitwiseAND(F.lit(0xFFFFFF))).alias("rest"))
    free, edges = FREE_BITS, []
    while free > MAX_BITS:                                     # fingerprints with fewer free bits are all linked
        large = stored(members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
                       .select("group"), "large-groups")
        if large.isEmpty():
            break
        edges.append(stored(link_groups(members.join(large, "group", "left_anti")), "links"))
        members = stored(narrowed(members.join(large, "group", "left_semi"), free), "narrowed-groups")
        free -= free // 4
    return reduce(DataFrame.union, edges, link_groups(members))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, node, component_id): each row's fingerprint and the smallest id it is linked to.

    Links join documents whose fingerprints differ in at most 3 bits, and so do
    chains of links.  A null or empty text has the fingerprint 0 and is linked
    like any other.  Null ids are in their component but never name it, unless
    it has no other.
    """
    marked = stored(map_texts(docs, lambda texts: [fingerprints(texts)], "node long"), "fingerprints")
    nodes = stored(marked.groupBy("node").agg(F.min("doc_id").alias("least")), "nodes")
    roots = nodes.join(components(link_fingerprints(nodes)), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    named = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(stored(roots.join(named, "root").select("node", "component_id"), "components"), "node").select(
        "doc_id", "node", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of a smaller id, unchanged.

    Rows that cannot be told apart by their ids stay: those without an id, and all
    rows of the smallest id of a group.
    """
    extra = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["extra"], "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
