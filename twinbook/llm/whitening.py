"""Whitening of embeddings from an exact covariance.

Every vector becomes a row of integers.  Each dimension is cut into bit planes,
packed across the rows into 64-bit words.  The number of ones that two planes have
in common, weighted by the planes' place values and summed, is the exact sum of
products of two dimensions.  These sums are centred as integers, so nothing is
lost however far the data lie from zero, and only then divided and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinbook.llm.common import read_table
from twinbook.llm.vectors import is_whole, matrix

#: Integer steps per unit of an entry.
STEPS = 64
#: Most components that are returned.
COMPONENTS = 32
#: Rows whose bit planes are compared at once.
BLOCK = 1 << 13
#: Largest integer entry: beyond it doubles skip integers.
LARGEST = 1 << 52


class Whitening(NamedTuple):
    """The exact row count and column sums, and the projection made from the covariance."""
    n: int
    sums: list[int]
    axes: np.ndarray                    # dimensions x components, each divided by its deviation
    explained: np.ndarray
    identity_error: float


def planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of non-negative integers: a packed plane for each column and bit, and the bits in a column.

    Rows beyond the last are zeros and add nothing.
    """
    bits = int(values.max(initial=1)).bit_length()
    rows = -len(values) % 64 + len(values)
    out = np.zeros((values.shape[1], bits, rows // 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((values.T >> bit & 1).astype(bool), axis=1)
        out[:, bit, :packed.shape[1]] = packed
    return out.reshape(-1, rows // 8).view(np.uint64), bits


def products(values: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns, as Python integers."""
    least = values.min(axis=0)
    packed, bits = planes(values - least)
    common = np.zeros((len(packed), len(packed)), np.int64)
    for i, plane in enumerate(packed):
        common[i, i:] = np.bitwise_count(plane & packed[i:]).sum(axis=1, dtype=np.int64)
    common = np.triu(common, 1).T + common
    columns = values.shape[1]
    common = common.reshape(columns, bits, columns, bits)
    total = np.zeros((columns, columns), object)
    for p in range(bits):
        for q in range(bits):
            total += common[:, p, :, q].astype(object) << (p + q)
    # From the shifted columns y back to x = y + least.
    least, sums = least.astype(object), (values - least).astype(object).sum(axis=0)
    cross = np.outer(least, sums)
    return total + cross + cross.T + len(values) * np.outer(least, least)


def with_ones(values: np.ndarray) -> np.ndarray:
    """A first column of ones: products with it are the row count and the column sums."""
    return np.column_stack([np.ones(len(values), np.int64), values])


def scatter(vectors: DataFrame, origin: int) -> DataFrame:
    """Sums of products (``i``, ``j``, ``total``) of all pairs of columns i <= j of ``vector``; column 0 is ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = with_ones(matrix(batch.column(0), STEPS, LARGEST) + origin)
            for start in range(0, len(values), BLOCK):
                total = total + products(values[start:start + BLOCK])
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(map(Decimal, total[i, j]), pa.decimal128(38))], names=["i", "j", "total"])

    parts = vectors.select("vector").mapInArrow(run, "i int, j int, total decimal(38,0)")
    return parts.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


def fit(vectors: DataFrame, components: int = COMPONENTS, origin: int = 0) -> Whitening | None:
    """The whitening of all rows of ``vector`` (whole vectors of one length); None without rows.

    Only one number for each pair of dimensions reaches the driver.  Directions
    in which the vectors do not differ have no component.
    """
    entries = scatter(vectors, origin).collect()
    if not entries:
        return None
    total = np.zeros((max(e.j for e in entries) + 1,) * 2, object)
    for e in entries:
        total[e.i, e.j] = total[e.j, e.i] = int(e.total)
    n, sums = total[0, 0], total[0, 1:]
    centred = n * total[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / n ** 2).astype(np.float64)        # each division is rounded once
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = spread[::-1], axes[:, ::-1]
    real = spread > len(spread) * np.finfo(float).eps * max(spread.max(initial=0), 0)
    chosen = np.flatnonzero(real)[:components]
    axes = axes[:, chosen] / np.sqrt(spread[chosen])
    rest = axes.T @ covariance @ axes - np.eye(len(chosen))
    return Whitening(n, list(sums), axes, spread[chosen] / (np.trace(covariance) or 1),
                     float(np.abs(rest).max(initial=0)))


def from_mean(values: np.ndarray, model: Whitening) -> np.ndarray:
    """n * x - sum of every entry, as integers whose squares can be summed without loss."""
    furthest = model.n * int(np.abs(values).max(initial=0)) + max(map(abs, model.sums), default=0)
    kind = np.int64 if len(model.sums) * furthest ** 2 < 2 ** 63 else object
    return model.n * values.astype(kind) - np.array(model.sums, kind)


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id",
           components: int = COMPONENTS, origin: int = 0) -> DataFrame:
    """Every vector on the leading principal components of all vectors, each with unit variance.

    An entry c counts as the integer floor(64 * c) + ``origin``.
    One row per vector with ``key``, ``n`` vectors used, ``deviation`` (squared
    distance from the mean, times n squared), ``whitened``, ``explained`` (each
    component's share of the variance) and ``identity_error`` (how far the
    whitened covariance is from the identity).

    A vector that is null or empty, holds a null or non-finite entry or is not of
    the most frequent length (the shorter, if two are) takes no part.  Repeated
    rows count each time, null keys stay.  Without vectors the result is empty.
    """
    found = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(is_whole("vector"))
    sizes = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    found = found.where((F.size("vector") == (sizes.size if sizes else 0)) & (F.size("vector") > 0))
    model = fit(found, components, origin)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            away = from_mean(matrix(batch.column(1), STEPS, LARGEST) + origin, own)
            squares = (away * away).sum(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(Decimal, squares), pa.decimal128(38)),
                 pa.array(list((away / own.n).astype(np.float64) @ own.axes), pa.list_(pa.float64()))],
                names=["key", "deviation", "whitened"])

    made = StructType.fromDDL("deviation decimal(38,0), whitened array<double>")
    out = found.mapInArrow(run, StructType([found.schema["key"], *made]))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]) if model else F.array().cast("array<double>")
    return out.select(F.col("key").alias(key), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                      "whitened", explained.alias("explained"),
                      F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 32 whitened components, one row per component.

    ``deviation`` is null where it exceeds a long.
    """
    found = whiten(read_table(spark, folder, "embeddings"), origin=1_000_000)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                        each).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
                                     "of.whitened", "of.explained", "identity_error")
