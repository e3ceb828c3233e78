"""Removing lines that many documents share, such as headers, footers and notices.

Two Bloom filters tell which lines may occur more than once.  Only those lines
are shuffled, as digests, to be counted exactly and to choose the document that
keeps each of them.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import map_texts, read_table, stored
from twinbook.llm.seen import find_repeats

#: White space of ASCII, which doesn't count at the ends of a line.
BLANK = b" \t\n\r\x0b\x0c"
#: Characters a line must have, and documents that must share it, to be removed.
MIN_CHARS, MIN_DOCS = 20, 3
#: Bytes of each Bloom filter.
FILTER_BYTES = 1 << 24


def line_keys(text: bytes, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """The digest of each line without outer white space and case; None for short lines."""
    keys = [line.strip(BLANK).lower() for line in text.split(b"\n")]
    return [blake2b(k, digest_size=16).digest() if len(k) >= min_chars and len(k.decode()) >= min_chars else None
            for k in keys]


def own_keys(text: bytes) -> list[bytes]:
    """The different digests of a text."""
    return list(set(line_keys(text)) - {None})


def drop_shared_lines(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``n_lines``, ``n_dropped`` and the ``kept`` lines of every text.

    A line of at least 20 characters that at least 3 documents hold (without
    outer white space and ASCII case) stays only in the document with the largest
    id.  A null or empty text is one empty line.  Rows with the same ``doc_id``
    are one document, and a null id is smaller than any other.  A column of
    ``keep`` named like a result is replaced.
    """
    docs = docs.select(*dict.fromkeys(["doc_id", "text", *keep]))
    context = docs.sparkSession.sparkContext
    repeats = context.broadcast(find_repeats(
        docs, lambda texts: np.frombuffer(b"".join(k for t in texts for k in own_keys(t)), "<u8")[::2], FILTER_BYTES))

    def suspects(texts: list[bytes]):
        found = [own_keys(t) for t in texts]
        hashes = np.frombuffer(b"".join(k for keys in found for k in keys), "<u8")[::2]
        flags = iter(repeats.value.suspects(hashes))
        return [[[k for k in keys if next(flags)] for keys in found]]

    lines = stored(map_texts(docs, suspects, "keys array<binary>").where(F.size("keys") > 0)
                   .select("doc_id", F.explode("keys").alias("key")), "suspect-lines")
    shared = (lines.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
              .where(F.col("n") >= MIN_DOCS).select("key", "last"))
    gone = (lines.join(stored(shared, "shared-lines"), "key").where(~F.col("doc_id").eqNullSafe(F.col("last")))
            .groupBy(F.col("doc_id").alias("document")).agg(F.collect_set("key").alias("lines to remove")))

    def cut(texts: list[bytes], gone: list):
        rows = []
        for text, keys in zip(texts, gone):
            lines = text.split(b"\n")
            if keys:
                keys = set(keys)
                kept = [line for line, key in zip(lines, line_keys(text)) if key not in keys]
                rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
            else:
                rows.append((len(lines), 0, text.decode()))
        return zip(*rows)

    return map_texts(docs.join(gone, docs["doc_id"].eqNullSafe(gone["document"]), "left"), cut,
                     "n_lines long, n_dropped long, kept string", keep, using=["lines to remove"])


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents, with the columns they have, without the lines they share with others.

    A null text that loses nothing stays null; ``n_chars``, where there is one, is
    the new length.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index("text")
    plain = docs.toDF(*names).withColumns({"doc_id": F.col(names[docs.columns.index("doc_id")]),
                                           "text": F.col(names[at]), "_null": F.col(names[at]).isNull()})
    cut = drop_shared_lines(plain, keep=("_null", *(n for n in names if n != names[at])))
    text = F.when(~F.col("_null"), F.col("kept"))
    return cut.select(*[(text if c == "text" else F.length(text).cast(docs.schema[c].dataType) if c == "n_chars"
                         else F.col(n)).alias(c) for n, c in zip(names, docs.columns)])


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of those it keeps."""
    return drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
