"""Exact token counts, also of documents too long to encode in one piece.

A huge document is cut into overlapping chunks.  Each is encoded with offsets,
and two neighbours are spliced where both have the same run of tokens, ended by
white space, inside their overlap.  What stands before such a boundary cannot
change what follows it.  Where no boundary is found, the overlap is widened up to
a chunk.  Then one chunk grows to four times its length, so a text without any
boundary is encoded about twice in all, not once for each chunk.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from functools import lru_cache
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinbook.llm.common import map_texts, read_table

#: Texts of more characters than this are encoded in chunks.
CHUNK = 1 << 15
#: Characters that two chunks share at first.
OVERLAP = 1 << 9
#: Equal tokens in a row, before and after a boundary, that prove it stable.
RUN = 4
#: How many times longer a chunk gets that has no boundary near its end.
GROWTH = 4
#: Words whose counts a process remembers before it starts anew.
REMEMBERED = 1 << 19


class Part(NamedTuple):
    """The tokens of a part of a text: where it starts, ids, and first character and end of each from there."""
    start: int
    ids: list[int]
    offsets: list[tuple[int, int]]


class TokenCounter:
    """Counts the tokens of texts as one ``tokenizers`` file (given as text) makes them."""

    def __init__(self, tokenizer: str, separate_words: bool, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] | None = {} if separate_words else None

    def encode(self, text: str, start: int, end: int) -> Part:
        """The tokens of a part of the text."""
        made = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return Part(start, made.ids, made.offsets)

    def boundary(self, text: str, left: Part, right: Part, start: int, end: int) -> tuple[int, int, int] | None:
        """Where in [start, end) white space parts both encodings alike, and the tokens of each before it."""
        for gap in re.finditer(r"[ \n]+", text[start:end]):
            at, places, sides = start + gap.start(), [], []
            for part in (left, right):
                n = bisect_left(part.offsets, at - part.start, key=itemgetter(0))
                if n < RUN or n + RUN > len(part.ids) or part.offsets[n - 1][1] > at - part.start:
                    break
                places.append(n)
                sides.append([(i, s + part.start, e + part.start) for i, (s, e) in zip(
                    part.ids[n - RUN:n + RUN], part.offsets[n - RUN:n + RUN])])
            if len(sides) == 2 and sides[0] == sides[1]:
                return at, *places
        return None

    def count_long(self, text: str) -> int:
        """Tokens of a huge text, from overlapping chunks."""
        total, first, counted = 0, 0, 0                       # first: where uncounted tokens begin; counted: those before
        end = min(self.chunk, len(text))
        part = self.encode(text, 0, end)
        while end < len(text):
            overlap = self.overlap
            while overlap <= self.chunk and end - overlap > first:
                if not re.search(r"[ \n]", text[end - overlap:end]):
                    overlap *= 2
                    continue
                until = min(end + self.chunk, len(text))
                following = self.encode(text, end - overlap, until)
                cut = self.boundary(text, part, following, end - overlap, end)
                if cut is not None:
                    total += cut[1] - counted
                    first, counted = cut[0], cut[2]
                    break
                overlap *= 2
            else:                                             # no stable boundary: one longer chunk
                until = min(first + GROWTH * (end - first), len(text))
                following, counted = self.encode(text, first, until), 0
            part, end = following, until
        return total + len(part.ids) - counted

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if self.known is None:
            short = [t if len(t) <= self.chunk else "" for t in texts]
            made = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
            return [self.count_long(t) if len(t) > self.chunk else len(m) for t, m in zip(texts, made)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [t.replace("\n", " ").split(" ") if len(t) <= self.chunk else [] for t in texts]
        new = list(set().union(*words).difference(self.known))
        made = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, made)))
        return [self.count_long(t) if len(t) > self.chunk else sum(map(self.known.__getitem__, w))
                for t, w in zip(texts, words)]


@lru_cache(maxsize=2)
def counter(tokenizer: str, separate_words: bool) -> TokenCounter:
    """One counter per tokenizer and process."""
    return TokenCounter(tokenizer, separate_words)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, separate_words: bool = False,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the byte and token counts of every whole text.

    Set ``separate_words`` for a tokenizer that drops white space, so that no
    token depends on a neighbouring word; each distinct word is then encoded
    once.  ``over_limit`` marks texts of more than ``limit`` tokens.  A null text
    is an empty one, with no tokens.  A column of ``keep`` named like a result
    is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts: list[bytes]):
        tokens = counter(shared.value, separate_words).count([t.decode() for t in texts])
        return [len(t) for t in texts], tokens, [n > limit for n in tokens]

    return map_texts(docs, work, "n_bytes long, n_tokens long, over_limit boolean", keep)


def token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file, separate_words=True)
