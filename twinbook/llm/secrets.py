"""Finding credentials in texts: by what stands around them, and by how random they look.

Patterns find values that are assigned to a telling name, access keys and long hex
strings.  Beyond these, every long run of credential characters is read by two
character Markov models, one of random strings and one of ordinary identifiers.  A
run that the first explains much better than the second is a secret, wherever it
stands.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate, batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.llm.common import map_texts, read_table, sample

#: A value assigned to a name that promises a secret; the value is group 2.
ASSIGNED = re.compile(r"""(?=[past])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: Least characters of an assigned value.
ASSIGNED_LENGTH = 8
#: A key id of a cloud account, from 16 characters, and a run of hex digits, from 32.
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{12,}"), re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Characters that credentials are made of, and the least length of a run that the models read.
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Log-likelihood ratio per character from which a run is a secret.  The least run then has odds of e^20 to 1.
RATIO = 1.25
#: Characters of a run within which a pair of them counts once.
STRETCH = 64
#: Documents whose words the models learn from, most identifiers made of them, and random strings of each alphabet.
DOCUMENTS, ORDINARY, STRINGS = 2000, 20000, 500
#: The places in CHARACTERS of the alphabets of random strings: hex, lower case and digits, all letters and digits.
ALPHABETS = (np.r_[26:32, 52:62], np.r_[26:62], np.r_[0:62])


def codes(run: str) -> np.ndarray:
    """The places in CHARACTERS of a string's characters; others are left out."""
    return PLACES[np.frombuffer(run.encode("ascii", "ignore"), np.uint8)]


PLACES = np.zeros(128, np.int64)
PLACES[np.frombuffer(CHARACTERS.encode(), np.uint8)] = np.arange(len(CHARACTERS))


def chain(strings: list[str]) -> np.ndarray:
    """The log-probability of each character after each other, learnt from examples."""
    counts = np.full((len(CHARACTERS), len(CHARACTERS)), 0.05)
    for s in strings:
        at = codes(s)
        np.add.at(counts, (at[:-1], at[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def fit(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of every pair of characters, from labelled strings.

    ``samples`` holds ``string`` and ``secret`` (0 or 1) and has to fit the driver.
    """
    rows = samples.where("string is not null").select("string", "secret").collect()
    return chain([r.string for r in rows if r.secret]) - chain([r.string for r in rows if not r.secret])


def random_strings(count: int = STRINGS, seed: int = 7) -> list[str]:
    """Made-up secrets to learn from: random strings of the usual alphabets and lengths."""
    random = np.random.default_rng(seed)
    characters = np.array(list(CHARACTERS))
    return ["".join(characters[random.choice(alphabet, random.integers(16, 64))])
            for alphabet in ALPHABETS for _ in range(count)]


def identifiers(text: str) -> list[str]:
    """Words of a text, three at a time, spelt as identifiers spell them."""
    words = [w for w in re.findall(r"[A-Za-z0-9]+", redacted(text, pattern_spans(text))) if not w.isdigit()]
    spell = (lambda *w: w[0] + "".join(map(str.capitalize, w[1:])), lambda *w: "_".join(w), lambda *w: "-".join(w),
             lambda *w: "/".join(w), lambda *w: "_".join(w).upper(), lambda *w: "".join(map(str.capitalize, w)))
    return [spell[i % len(spell)](*three) for i, three in enumerate(batched(words, 3))]


def labelled_strings(docs: DataFrame, documents: int = DOCUMENTS, most: int = ORDINARY) -> DataFrame:
    """Strings labelled as secrets or not, to learn from.

    Secrets are random strings.  Ordinary identifiers, at most ``most``, are made
    of the words of a bounded sample of texts, without what the patterns find.
    """
    found = map_texts(sample(docs, documents), lambda texts: [[identifiers(t.decode()) for t in texts]],
                      "strings array<string>", keep=())
    ordinary = found.select(F.explode("strings").alias("string")).distinct().orderBy(
        F.xxhash64("string"), "string").limit(most).withColumn("secret", F.lit(0))
    made = docs.sparkSession.createDataFrame([(s, 1) for s in random_strings()], "string string, secret int")
    return ordinary.union(made)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the three patterns find: kind, start and end in characters."""
    return ([("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_LENGTH]
            + [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)])


def evidence(run: str, ratios: np.ndarray) -> float:
    """The log-likelihood ratio per character.

    A pair of characters counts once in every ``STRETCH``: rulers and patterns repeat, random strings hardly do.
    """
    at = codes(run)
    pairs = np.unique(at[:-1] * len(CHARACTERS) + at[1:] + np.arange(len(at) - 1) // STRETCH * ratios.size)
    return float(ratios.ravel()[pairs % ratios.size].sum() / (len(at) - 1))


def random_spans(text: str, ratios: np.ndarray, threshold: float = RATIO) -> list[tuple[str, int, int]]:
    """Runs that look random; digits alone are a number, not a secret."""
    out = []
    for m in RUN.finditer(text):
        if not m[0].isdigit():
            if evidence(m[0], ratios) >= threshold:
                out.append(("random", *m.span()))
    return out


def listed(spans: list[tuple[str, int, int]]) -> str:
    """Spans as text: kind:start:end, by start and then by kind."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]))))


def scan(text: str, ratios: np.ndarray) -> tuple[list, list]:
    """The spans that patterns find, and the random runs that touch none of them."""
    known, more = pattern_spans(text), random_spans(text, ratios)
    starts = sorted(s for _, s, _ in known)
    reach = list(accumulate((e for _, _, e in sorted(known, key=lambda s: s[1])), max, initial=0))
    return known, [m for m in more if reach[bisect_left(starts, m[2])] <= m[1]]


def find_secrets(docs: DataFrame, ratios: np.ndarray, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the secrets of every whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count what the patterns find,
    ``pattern_spans`` lists it and ``spans`` lists all secrets, as kind:start:end
    in characters.  ``redacted`` is the text with each secret replaced by its kind.
    A null text is an empty one, without secrets.  A column of ``keep`` named like
    a result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def work(texts: list[bytes]):
        out = []
        for text in map(bytes.decode, texts):
            known, more = scan(text, shared.value)
            counts = [sum(k == kind for k, _, _ in known) for kind in KINDS[:3]]
            out.append((*counts, listed(known), listed(known + more), redacted(text, known + more)))
        return zip(*out)

    return map_texts(docs, work, "n_assign long, n_access long, n_hex long, pattern_spans string, spans string, "
                                 "redacted string", keep)


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every secret replaced by its kind in brackets; overlapping ones become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of what the patterns find, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, fit(labelled_strings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
