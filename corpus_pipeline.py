"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; ``folder``
holds the other input tables.  ``run`` writes every stage's documents to the
shared folder and reads them back for the next, so a lost executor repeats at
most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm import common, decontaminate, language, line_dedup, pieces, simhash


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.with_known_language(docs)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return line_dedup.without_shared_lines(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not benchmark text to a twentieth or more."""
    return decontaminate.without_contaminated(docs, common.read_table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, as unsigned 32-bit integers, each token's byte span, and the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(docs, model, keep=("doc_id", "lang", "source")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("line dedup", own_lines),
    ("near-duplicates", distinct_texts),
    ("decontamination", unseen_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = common.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
