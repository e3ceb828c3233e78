"""Cleaning texts line by line, then rejecting those that lose too much.

Every line is judged by its punctuation, by whether it is navigation and by
whether it is boilerplate.  Lines that fail are removed.  So are menus with one
entry on each line, which only the lines around an entry tell from a heading.  A
document goes when too little of it is left, whatever its topic or language.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import map_texts, read_table

#: Characters that prose rarely uses.
SYMBOL = re.compile(rb"[#*$%&|<>]")
#: Marks between the entries of a menu, as words of their own.
SEPARATORS = {b"|", b">", b"\xc2\xbb", b"\xe2\x80\xba", b"\xc2\xb7", b"\xe2\x80\xa2", b"/"}
#: Marks that end or divide sentences, in any of the usual scripts.
STOPS = re.compile("|".join(map(re.escape, ".!?:;…。！？：；؟۔।")).encode())
#: In a text that has such marks, a line of more words without one is no prose; one of fewer may be a heading.
HEADING_WORDS = 8
#: So many entries of at most ENTRY_WORDS words on lines in a row are a menu.
MENU_LINES, ENTRY_WORDS = 4, 4
#: Phrases of site furniture, as they stand in lower-cased lines.
BOILERPLATE = re.compile(
    rb"all rights reserved|cookie policy|accept (all )?cookies|we use cookies|privacy policy|"
    rb"terms of (use|service)|enable javascript|click here|subscribe to our|sign up for|"
    rb"tous droits r\xc3\xa9serv\xc3\xa9s|alle rechte vorbehalten|todos los derechos reservados")
#: A short line with a boilerplate phrase is furniture; a long one only mentions it.
BOILERPLATE_WORDS = 30
#: The share of a document's words that its removed lines may hold.
MAX_LOST = 0.5


def line_fails(words: list[bytes], line: bytes) -> bool:
    """Whether one line is to be removed: bad punctuation, navigation or boilerplate."""
    n = len(words)
    if 5 * len(SYMBOL.findall(line)) > 2 * n and n > 2:       # symbols in place of punctuation
        return True
    if 3 * line.count(b"!!") > n:                             # shouting
        return True
    if 4 * sum(w in SEPARATORS for w in words) > n:           # a menu
        return True
    if n >= 20 and 2 * sum(map(bytes.__eq__, words, words[1:])) > n:  # one word over and over
        return True
    return n <= BOILERPLATE_WORDS and BOILERPLATE.search(line.lower()) is not None


def menu_lines(lines: list[list[bytes]]) -> set[int]:
    """The places of lines that are entries of a menu: short lines without a stop, several in a row.

    Empty lines between entries don't end a menu.
    """
    found, run = set(), []
    for i, words in enumerate([*lines, [b"."]]):
        if words and (len(words) > ENTRY_WORDS or STOPS.search(words[-1])):
            if len(run) >= MENU_LINES:
                found.update(run)
            run = []
        elif words:
            run.append(i)
    return found


def judge(text: bytes, max_lost: float = MAX_LOST) -> tuple[int, int, int, int, int, bool, bool, bytes]:
    """Counts and verdicts of one text, and what its removed lines leave."""
    words = text.split()
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated, covered = 0, 0                                  # covered: words before it are counted
    if len(triples) < len(words) - 2:
        for i, triple in enumerate(zip(words, words[1:], words[2:])):
            if triples[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines, seen, doubles, kept, lost = text.split(b"\n"), set(), 0, [], 0
    split = [*map(bytes.split, lines)]
    menu, has_sentences = menu_lines(split), STOPS.search(text) is not None
    for i, (line, own) in enumerate(zip(lines, split)):
        if own:
            doubles += line in seen
            seen.add(line)
        unstopped = has_sentences and len(own) > HEADING_WORDS and not STOPS.search(line)
        if own and (unstopped or i in menu or line_fails(own, line)):
            lost += len(own)
        else:
            kept.append(line)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (len(words), len(b"".join(words).decode()), len(SYMBOL.findall(text)), doubles, repeated,
            failed, not failed and lost <= max_lost * len(words), b"\n".join(kept))


def clean_lines(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with every text's counts, verdicts and cleaned text.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines equal
    to an earlier line, ``n_repeat_words`` the words inside three-word runs that
    the text holds twice or more.  ``base_failed`` marks texts of under 50 words
    or mostly such runs; ``kept`` those that pass this and lose at most half of
    their words with ``cleaned``'s removed lines.  A null or empty text has no
    words and fails.  A column of ``keep`` named like a result is replaced.
    """
    return map_texts(docs, lambda texts: zip(*map(judge, texts)),
                     "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, kept boolean, cleaned string", keep)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line-rule counts and verdict of every document."""
    rules = clean_lines(read_table(spark, folder, "documents"))
    return rules.withColumn("cleaned_chars", F.length("cleaned")).drop("cleaned")
