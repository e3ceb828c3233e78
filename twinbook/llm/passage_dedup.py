"""Removing passages that an earlier document already holds, byte by byte.

All suffixes of the corpus that share their first 50 bytes have to meet.  Instead
of sorting every suffix at once, suffixes are dealt to buckets and one bucket is
sorted at a time.  A cover sample decides the bucket: of the 16-byte strings
inside a suffix's first 50 bytes, the one with the smallest hash.  Equal passages
have the same sample, wherever they stand, and neighbouring suffixes mostly share
theirs, so a run of them travels as one short piece of text.

The sample also tells, before anything is moved, which suffixes can have a twin:
only those go to a bucket whose sample occurs more than once in the corpus.  A bucket
that is too large for one task, as when most texts hold the same common phrase,
is not sorted: its suffixes are spread by their whole passage instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import joined, map_texts, mix, read_table, slices, stored, texts_of
from twinbook.llm.seen import find_repeats

#: Bytes of a passage, and of the strings that the cover sample picks from it.
PASSAGE, SAMPLE = 50, 16
#: Bytes of each Bloom filter.
FILTER_BYTES = 1 << 25
#: Runs of suffixes in a bucket; a task sorts one bucket at a time.
BUCKET_RUNS = 1 << 17
#: Runs of one bucket that a task sorts; the suffixes of larger buckets are spread.
MOST_RUNS = 1 << 19
#: Bytes of text whose runs a task gathers before it sends them to the buckets.
GATHER_BYTES = 1 << 24
#: Stands for a document without an id: smaller than every id.
NO_ID = -(2 ** 63)


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (8 or more) that start at each byte."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    own, width = data.astype(np.uint64), 1
    while width < 8:                                           # eight bytes are a number
        own = own[:-width] | own[width:] << np.uint64(8 * width)
        width *= 2
    while width < size:                                        # longer strings: two overlapping halves
        step = min(width, size - width)
        own = mix(own[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + own[step:])
        width += step
    return mix(own) if size == 8 else own


def suffix_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passage starts with the same sample: text number, first, length, sample; and the text."""
    data, ends = joined(texts)
    least, width = string_hashes(data, SAMPLE), 1
    span = PASSAGE - SAMPLE + 1
    while width < span and len(least):
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    starts = np.concatenate([np.zeros(0, np.int64), *(
        np.arange(a, b - PASSAGE + 1) for a, b in zip(ends[:-1], ends[1:]) if b - a >= PASSAGE)])
    sample = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (sample[1:] != sample[:-1]) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    length = np.diff(np.r_[first, len(starts)])
    text = np.searchsorted(ends, starts[first], side="right") - 1
    return text, starts[first], length, sample[first], data


def sample_keys(texts: list[bytes]) -> np.ndarray:
    """The sample of every run of suffixes."""
    return suffix_runs(texts)[3]


def run_passages(lengths: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The hash of the passage at every start of every run.

    Run ``i`` has ``lengths[i]`` starts; its text, PASSAGE - 1 bytes longer, stands
    in ``data`` after that of run i - 1.
    """
    begins = np.cumsum(np.r_[0, lengths[:-1] + PASSAGE - 1])
    at = np.repeat(begins - np.cumsum(np.r_[0, lengths[:-1]]), lengths) + np.arange(lengths.sum())
    return string_hashes(data, PASSAGE)[at]


def repeated_starts(ids: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Sort one bucket's suffixes; tell which start a passage that a smaller id also starts.

    Run ``i`` belongs to document ``ids[i]``.
    """
    passage, owner = run_passages(lengths, data), np.repeat(ids, lengths)
    order = np.argsort(passage)
    passage, owner = passage[order], owner[order]
    new = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    least = np.minimum.reduceat(owner, new)
    out = np.empty(len(order), bool)
    out[order] = owner > np.repeat(least, np.diff(np.r_[new, len(order)]))
    return out


FOUND = "id long, first long, last long, passage long"
SENT = "bucket int, ids binary, firsts binary, lengths binary, data binary, known boolean"


def repeats_by_passage(suffixes: DataFrame) -> DataFrame:
    """(id, first, last) of the suffixes whose ``passage`` also starts in a smaller id.

    Starts less than a passage apart cover one span, so each stretch of PASSAGE
    starts comes back as one row.
    """
    least = suffixes.groupBy("passage").agg(F.min("id").alias("least"))
    return (suffixes.join(least, "passage").where("id > least")
            .groupBy("id", F.floor(F.col("first") / PASSAGE)).agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("id", "first", "last"))


def repeated_passages(docs: DataFrame, most: int = MOST_RUNS) -> DataFrame:
    """Byte spans [first, last) of each document whose passages also start in a smaller id."""
    context = docs.sparkSession.sparkContext
    repeats = find_repeats(docs, sample_keys, FILTER_BYTES)
    buckets = max(32, -(-repeats.total // BUCKET_RUNS))
    shared = context.broadcast(repeats)

    def send(ids, firsts, lengths, samples, texts) -> Iterator[pa.RecordBatch]:
        """Gathered runs, by bucket.  Of equal runs only the smallest id's goes; the others are repeats."""
        least: dict[bytes, int] = {}
        for text, own in zip(texts, ids.tolist()):
            if own < least.get(text, own + 1):
                least[text] = own
        known = ids > np.array([least[text] for text in texts], np.int64)
        bucket = np.where(known, mix(ids.view(np.uint64)), mix(samples)) % np.uint64(buckets)
        order = np.lexsort((known, bucket))
        group = bucket[order] * np.uint64(2) + known[order]
        for rows in np.split(order, np.flatnonzero(np.diff(group)) + 1):
            settled = bool(known[rows[0]])
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket[rows[0]]], pa.int32()),
                *[pa.array([part[rows].tobytes()], pa.binary()) for part in (ids, firsts, lengths)],
                pa.array([b"" if settled else b"".join([texts[i] for i in rows])], pa.binary()),
                pa.array([settled])], ["bucket", "ids", "firsts", "lengths", "data", "known"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                texts = texts_of(part)
                text, first, length, sample, data = suffix_runs(texts)
                may = shared.value.suspects(sample)
                text, first, length, sample = text[may], first[may], length[may], sample[may]
                raw, offset = data.tobytes(), np.cumsum([0, *map(len, texts)])[text]
                held.append((part.column("id").to_numpy()[text], first - offset, length, sample,
                             [raw[a:b] for a, b in zip(first.tolist(), (first + length + PASSAGE - 1).tolist())]))
                size += len(data)
                if size >= GATHER_BYTES:
                    yield from send(*map(np.concatenate, list(zip(*held))[:4]), sum((h[4] for h in held), []))
                    held, size = [], 0
        if sum(len(h[0]) for h in held):
            yield from send(*map(np.concatenate, list(zip(*held))[:4]), sum((h[4] for h in held), []))

    def resolve(rows: list[dict]) -> pa.RecordBatch:
        """The repeated spans of one bucket."""
        ids, firsts, lengths = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows])
                                for c in ("ids", "firsts", "lengths"))
        if rows[0]["known"]:
            spans = ids, firsts, firsts + lengths + PASSAGE - 1
        else:
            again = repeated_starts(ids, lengths, np.frombuffer(b"".join(r["data"] for r in rows), np.uint8))
            run = np.repeat(np.arange(len(ids)), lengths)
            edge = np.r_[True, run[1:] != run[:-1]]
            begin = np.flatnonzero(again & (edge | ~np.r_[False, again[:-1]]))
            end = np.flatnonzero(again & np.r_[edge[1:] | ~again[1:], True])
            within = np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            spans = ids[run[begin]], firsts[run[begin]] + within[begin], firsts[run[end]] + within[end] + PASSAGE
        return pa.RecordBatch.from_arrays([*(pa.array(s, pa.int64()) for s in spans), pa.nulls(len(spans[0]), pa.int64())],
                                          ["id", "first", "last", "passage"])

    def spread(row: dict) -> pa.RecordBatch:
        """Every suffix of a part of a large bucket, with its passage's hash."""
        ids, firsts, lengths = (np.frombuffer(row[c], np.int64) for c in ("ids", "firsts", "lengths"))
        first = np.repeat(firsts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        passage = run_passages(lengths, np.frombuffer(row["data"], np.uint8)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (
            np.repeat(ids, lengths), first, first + PASSAGE, passage)], ["id", "first", "last", "passage"])

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, runs, own = [], 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if (row["bucket"], row["known"]) != own:
                    if held:
                        yield resolve(held)
                    held, runs, own = [], 0, (row["bucket"], row["known"])
                held.append(row)
                runs += len(row["ids"]) // 8
                if runs > most:
                    yield from [resolve(held)] if row["known"] else map(spread, held)
                    held = []
        if held:
            yield resolve(held)

    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                         F.col("text").cast("string").alias("text"))
    found = stored(source.mapInArrow(deal, SENT).repartition("bucket").sortWithinPartitions("bucket", "known")
                   .mapInArrow(sort_buckets, FOUND), "repeated-passages")
    return found.where("passage is null").select("id", "first", "last").union(
        repeats_by_passage(found.where("passage is not null")))


def drop_repeated_passages(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), most: int = MOST_RUNS) -> DataFrame:
    """Columns ``keep`` with what is left of every text, as bytes, and the removed spans.

    A byte goes if a 50-byte string covers it that also starts in a document with
    a smaller ``doc_id``.  ``spans`` holds the maximal removed runs as byte
    offsets.  A null text is an empty one; texts of under 50 bytes stay whole.
    Rows with the same id are one document and do not repeat each other; a null
    id is smaller than any other.  A column of ``keep`` named like a result is
    replaced.
    """
    docs = docs.select(*dict.fromkeys(["doc_id", "text", *keep]))
    gone = repeated_passages(docs, most).groupBy("id").agg(
        F.collect_list(F.struct("first", "last")).alias("spans to remove"))

    def cut(texts: list[bytes], spans: list):
        rows = []
        for text, found in zip(texts, spans):
            merged, left, at = [], [], 0
            for span in sorted((s["first"], s["last"]) for s in found or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            for first, last in merged:
                left.append(text[at:first])
                at = last
            rows.append((len(text), sum(b - a for a, b in merged), [{"first": a, "last": b} for a, b in merged],
                         b"".join([*left, text[at:]])))
        return zip(*rows)

    both = docs.join(gone, F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == gone["id"], "left")
    return map_texts(both, cut, "n_bytes long, n_removed long, spans array<struct<first: long, last: long>>, "
                     "kept binary", keep, using=["spans to remove"])


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
