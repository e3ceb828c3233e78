"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax turns the average into language probabilities.  Embeddings and softmax
are trained by stochastic gradient descent on a bounded sample.  Rows kept out of
the training calibrate the probabilities, so that texts can be rejected whose
language is more likely wrong than right.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import collected_features, fold, map_texts, ngram_counts, read_table, sample

#: Bytes in a subword and hash buckets for them.
SUBWORD, BUCKETS = 3, 4096
#: Most labelled documents that the model learns from.
SAMPLE = 4000
#: Numbers in an embedding.
WIDTH = 16
#: Probability below which a text's language is rejected.
REJECT_BELOW = 0.5
#: The language of a text without one.
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, and what each subword adds to the score of each."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def subwords(texts: list[bytes]) -> np.ndarray:
    """How often each hashed subword occurs in each text."""
    return ngram_counts(texts, SUBWORD, BUCKETS)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(counts: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.5,
          seed: int = 7) -> LanguageModel:
    """Learn embeddings and softmax; every fifth row only calibrates the probabilities."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((counts.shape[1], 1), np.float32), np.zeros(1, np.float32))
    truth = np.searchsorted(languages, labels)
    share = np.divide(counts, np.maximum(counts.sum(axis=1, keepdims=True), 1), out=counts)
    random = np.random.default_rng(seed)
    embed = random.normal(0, 1, (counts.shape[1], WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = random.permutation(len(labels))
    held, rows = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 20 else order
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        random.shuffle(rows)
        for batch in np.array_split(rows, max(1, len(rows) // 16)):
            x = share[batch]
            mean = x @ embed
            miss = softmax(mean @ out + bias)
            miss[np.arange(len(batch)), truth[batch]] -= 1
            miss /= len(batch)
            back = miss @ out.T
            out -= step * 20 * (mean.T @ miss)
            bias -= step * miss.sum(axis=0)
            embed -= step * 200 * (x.T @ back)
    scores = share[held] @ embed @ out + bias

    def loss(scale: float) -> float:
        return -np.log(softmax(scale * scores)[np.arange(len(held)), truth[held]] + 1e-9).mean()

    scale = min(2.0 ** np.arange(-4, 5, 0.5), key=loss)
    return LanguageModel(languages, (scale * embed @ out).astype(np.float32), scale * bias)


def fit(docs: DataFrame) -> LanguageModel:
    """A model of the languages in column ``lang`` of at most SAMPLE documents."""
    return train(*collected_features(sample(docs.where("lang is not null"), SAMPLE), "lang", subwords))


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the language of every whole text and its probability.

    A text that is null or has no letter is ``und`` with score 0.  ``rejected``
    marks those and texts whose language is more likely wrong than right.  A
    column of ``keep`` named like a result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[bytes]):
        own = shared.value
        counts = subwords(texts)
        odds = softmax(counts @ own.weights / np.maximum(counts.sum(axis=1, keepdims=True), 1) + own.bias)
        best = odds.argmax(axis=1)
        letters = [t.isascii() and t.upper() != t.lower() or any(map(str.isalpha, t.decode())) for t in texts]
        return ([own.languages[b] if is_text else UNKNOWN for b, is_text in zip(best, letters)],
                np.where(letters, odds.max(axis=1), 0.0).astype(np.float64),
                ~np.array(letters) | (odds.max(axis=1) < REJECT_BELOW))

    return map_texts(docs, work, "lang_pred string, score double, rejected boolean", keep)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is not rejected, unchanged, by a model that learns from them."""
    names = [f"c{i}" if c != "text" else c for i, c in enumerate(docs.columns)]
    found = identify(docs.toDF(*names), fit(docs), keep=names)
    return found.where(~F.col("rejected")).select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
