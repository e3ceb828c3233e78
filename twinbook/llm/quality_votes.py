"""Text quality by the votes of similar labelled texts.

Labelled texts become vectors in a latent-semantic space: hashed byte n-grams,
weighted and reduced by a truncated singular value decomposition.  Every document
is compared with all of them by exact cosine products, in blocks, and its nearest
neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import collected_features, fold, map_texts, ngram_counts, read_table, sample

#: Bytes in an n-gram and hash buckets for them.
NGRAM, BUCKETS = 3, 4096
#: Most labelled documents that vote.
VOTERS = 4000
#: Dimensions of the latent space, and neighbours that vote on a document.
WIDTH, NEIGHBOURS = 64, 15
#: Weight of the share of repeated words beside the latent vector.
REPEATS = 3.0
#: Documents compared with the voters at once.
BLOCK = 256


class Voters(NamedTuple):
    """The projection into the latent space, and the labelled unit vectors there."""
    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def features(texts: list[bytes]) -> np.ndarray:
    """Counts of each hashed n-gram, and last the share of words that repeat the word before."""
    again = []
    for text in texts:
        words = text.split()
        again.append(sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1))
    return np.column_stack([ngram_counts(texts, NGRAM, BUCKETS), np.array(again, np.float32)])


def weighted(rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Unit vectors of n-gram counts, rare n-grams weighing more."""
    out = np.log1p(rows[:, :-1])
    out *= weight
    out /= np.maximum(np.sqrt(np.einsum("ij,ij->i", out, out))[:, None], 1e-9)
    return out


def project(unit: np.ndarray, repeats: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors in the latent space, which has one more axis for repeated words."""
    out = unit @ axes
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    out = np.column_stack([out, REPEATS * repeats])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn(rows: np.ndarray, labels: list[int], seed: int = 7) -> Voters:
    """The latent space of the labelled texts, by randomised subspace iteration."""
    n = len(labels)
    weight = np.log((1 + n) / (1 + (rows[:, :-1] > 0).sum(axis=0))).astype(np.float32) + 1
    unit = weighted(rows, weight)
    axes = np.random.default_rng(seed).normal(size=(unit.shape[1], min(WIDTH, max(n, 1)))).astype(np.float32)
    for _ in range(6):
        axes, _ = np.linalg.qr(unit.T @ (unit @ axes))
    return Voters(weight, axes, project(unit, rows[:, -1], axes), np.array(labels, np.float32))


def vote(rows: np.ndarray, voters: Voters) -> np.ndarray:
    """The similarity-weighted share of label 1 among each row's nearest voters."""
    if not len(voters.labels):
        return np.full(len(rows), 0.5)
    near = min(NEIGHBOURS, len(voters.labels))
    score = []
    for start in range(0, len(rows), BLOCK):
        block = rows[start:start + BLOCK]
        alike = project(weighted(block, voters.weight), block[:, -1], voters.axes) @ voters.vectors.T
        best = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(alike, best, axis=1), 1e-6) ** 4
        score.append((weight * voters.labels[best]).sum(axis=1) / weight.sum(axis=1))
    return np.clip(np.concatenate(score), 0, 1).astype(np.float64)


def fit(docs: DataFrame, labels: DataFrame) -> Voters:
    """Voters from the texts of at most VOTERS rows of ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    chosen = sample(labels.select("doc_id", "quality").where(F.col("quality").isNotNull()), VOTERS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return learn(*collected_features(texts, "quality", features))


def score_quality(docs: DataFrame, voters: Voters, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the quality ``score`` (0 to 1) of every whole text.

    A null text is an empty one; without any labelled text every score is 0.5.
    A column of ``keep`` named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    return map_texts(docs, lambda texts: [vote(features(texts), shared.value)],
                     "score double", keep)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by voters that exclude the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_quality(docs, fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
