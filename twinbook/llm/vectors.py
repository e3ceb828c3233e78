"""Embedding vectors as exact integers, for the operators that compare or whiten them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole(vector: str) -> Column:
    """Whether a vector and all of its entries are present and finite."""
    entry = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(F.col(vector).cast("array<double>"), entry), F.lit(False))


def matrix(vectors: pa.ListArray, scale: float, largest: int) -> np.ndarray:
    """``floor(scale * entry)`` of every entry, one row per vector; shorter vectors end in zeros.

    ValueError if a result is beyond ``largest``: what is computed from it would not be exact.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    entries = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(entries) and np.abs(entries).max() > largest:
        raise ValueError(f"an entry of {np.abs(entries).max() / scale:g} is too large to compute with exactly")
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = entries
    return out
