"""Helpers shared by the corpus operators: text in slices, hashed byte n-grams, tables.

The operators run Python on Arrow batches.  ``map_texts`` hands an operator the
texts of a batch in slices of bounded size, so the memory a task needs does not
depend on how long the texts of a batch happen to be.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes and rows of text worked on at once; one longer text is a slice of its own.
SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of at most SLICE_ROWS rows and about SLICE_BYTES of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
    cuts = np.union1d(np.flatnonzero(np.diff(part)) + 1, np.arange(SLICE_ROWS, batch.num_rows, SLICE_ROWS))
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def map_texts(docs: DataFrame, work: Callable[[list[bytes]], Sequence], fields: str,
              keep: Sequence[str] = ("doc_id",), using: Sequence[str] = ()) -> DataFrame:
    """Columns ``keep`` of every document and the columns ``fields`` (DDL) from its text.

    ``work`` takes the texts of a slice (bytes, null as empty) and returns one
    array or list per field.  It also takes a list of values for each column of
    ``using``.
    A kept column named like a field gives way to the field.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    source = docs.select(F.col("text").cast("string").alias("text"),
                         *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep) if c != "text"],
                         *[F.col(f"`{c}`").alias(f"u{i}") for i, c in enumerate(using)])
    kept = ["text" if c == "text" else f"k{i}" for i, c in enumerate(keep)]
    made = [f"m{i}" for i in range(len(new))]
    schema = StructType([*(source.schema[c] for c in kept),
                         *(StructField(m, f.dataType) for m, f in zip(made, new))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch):
                more = [part.column(f"u{i}").to_pylist() for i in range(len(using))]
                values = zip(work(texts_of(part), *more), target.types[len(kept):], strict=True)
                columns = [part.column(c) for c in kept] + [
                    v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in values]
                yield pa.RecordBatch.from_arrays(columns, names=target.names)

    out = source.mapInArrow(run, schema)
    return out.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)],
                      *[F.col(m).alias(c) for m, c in zip(made, new.names)])


def joined(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets at which each starts (and the last ends)."""
    ends = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), ends


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a hash."""
    v = values * np.uint64(0x9E3779B97F4A7C15)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(29)
    return v


def ngram_counts(texts: Sequence[bytes], length: int, buckets: int) -> np.ndarray:
    """How often each hashed byte n-gram occurs in each text: texts x buckets, float32.

    Every text is padded by a space on both sides, so that even one letter has
    an n-gram.  All n-grams of the whole text count.
    """
    data, ends = joined([b" " + t + b"  " for t in texts])
    key = np.zeros(max(0, len(data) - length + 1), np.uint32)
    for i in range(length):
        key = key * np.uint32(0x01000193) + data[i:len(data) - length + 1 + i]
    key = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - int(buckets).bit_length() + 1)
    out = np.empty((len(texts), buckets), np.float32)
    for i in range(len(texts)):
        out[i] = np.bincount(key[ends[i]:max(ends[i], ends[i + 1] - length + 1)], minlength=buckets)
    return out


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key's text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, drawn by a hash of ``doc_id``: the same ones however they are stored.

    Rows of one id are drawn or left out together, unless one id alone has more than ``size``.
    """
    total, draw = rows.count(), F.xxhash64("doc_id", F.lit("sample"))
    if total <= size:
        return rows
    for share in (2 * size / total, 1):                       # nearly always enough draws to find the limit
        draws = rows.select(draw.alias("draw")).where(F.col("draw") <= F.lit((2 * min(share, 1) - 1) * 2.0 ** 63))
        least = draws.orderBy("draw").limit(size + 1).collect()
        if len(least) > size:
            break
    limit = least[size].draw
    return rows.where(draw < limit if least[0].draw < limit else draw == limit).limit(size)


def collected_features(docs: DataFrame, target: str,
                       features: Callable[[list[bytes]], np.ndarray]) -> tuple[np.ndarray, list]:
    """The ``features`` of every text of a bounded sample, and its labels, on the driver."""
    def work(texts: list[bytes]):
        return [[zlib.compress(row.astype(np.float32).tobytes(), 1) for row in features(texts)]]

    rows = map_texts(docs, work, "made binary", keep=[target]).orderBy("made", target).collect()
    labels, made = [r[target] for r in rows], np.empty((len(rows), features([b""]).shape[1]), np.float32)
    for i in range(len(rows)):                                 # free each row's bytes as they are copied
        made[i], rows[i] = np.frombuffer(zlib.decompress(rows[i]["made"]), np.float32), None
    return made, labels


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back, which cuts their lineage."""
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
