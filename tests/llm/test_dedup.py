"""Line, passage and near-duplicate removal against brute force on made-up rows."""
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from twinbook.llm import simhash
from twinbook.llm.components import components
from twinbook.llm.line_dedup import drop_shared_lines
from twinbook.llm.passage_dedup import MOST_RUNS, drop_repeated_passages

WORDS = ["alpha", "béta", "gamma", "Delta", "x", "of", "the", "Ωmega"]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    lines = [" ".join(pick.choices(WORDS, k=pick.randrange(12))) for _ in range(40)]
    made = [(i, "\n".join(pick.choice(["", " ", "\t"]) + pick.choice(lines) for _ in range(pick.randrange(1, 9))))
            for i in range(120)]
    made += [(200 + i, made[7][1]) for i in range(25)] + [(300, "the " * 300), (301, "the " * 200), (302, "ab" * 100)]
    pick.shuffle(made)
    return made


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines(spark, rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[lower(line.strip(" \t\n\r\x0b\x0c"))].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    expected = {i: "\n".join(line for line in text.split("\n")
                             if gone.get(lower(line.strip(" \t\n\r\x0b\x0c")), i) == i) for i, text in rows}
    out = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in out} == expected
    assert all(r.n_lines - r.n_dropped == len(r.kept.split("\n")) or r.n_lines == r.n_dropped for r in out)


@pytest.mark.parametrize("most", [3, MOST_RUNS])
def test_passages(spark, rows, most):
    """The same bytes go, whether buckets are sorted or too large for that."""
    first = {}
    for i, text in sorted(rows):
        raw = text.encode()
        for p in range(len(raw) - 49):
            first.setdefault(raw[p:p + 50], i)
    expected = {}
    for i, text in rows:
        raw = text.encode()
        gone = {q for p in range(len(raw) - 49) if first[raw[p:p + 50]] < i for q in range(p, p + 50)}
        expected[i] = bytes(b for q, b in enumerate(raw) if q not in gone)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    out = drop_repeated_passages(table, most=most).collect()
    assert {r.doc_id: bytes(r.kept) for r in out} == expected
    assert all(r.n_removed == sum(s["last"] - s["first"] for s in r.spans) == r.n_bytes - len(r.kept) for r in out)


@pytest.mark.parametrize("most", [4, simhash.GROUP])
def test_linked_fingerprints(spark, most):
    """All fingerprints within 3 bits connect, however small the groups are that one task compares."""
    pick = random.Random(2)
    base = [pick.getrandbits(64) for _ in range(30)]
    nodes = {0, 1, 2 ** 64 - 1, *base}
    for b in base[:12]:
        for _ in range(12):
            b ^= sum(1 << i for i in pick.sample(range(64), pick.randrange(1, 5)))
            nodes.add(b)
    values = np.array(sorted(nodes), np.uint64)
    group = {int(v): int(v) for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= 3]:
            a, b = root(int(v)), root(int(w))
            group[a] = b
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "node long")
    edges = simhash.link_fingerprints(table, most)
    found = {int(v): int(v) for v in values}
    found |= {r.node % 2 ** 64: r.root % 2 ** 64 for r in components(edges).collect()}
    same = {(root(v), found[v]) for v in found}
    assert len(same) == len({a for a, _ in same}) == len({b for _, b in same})


def test_groups_are_linked_whole(spark):
    """Also those that end in the middle of a batch in which the next group starts."""
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    own.conf.set("spark.sql.shuffle.partitions", "1")
    near = [0, *(1 << i for i in range(11))]                   # all within 2 bits of each other
    members = [(group, 0, (group << 20) + n) for group in range(4) for n in near]
    out = simhash.link_groups(own.createDataFrame(members, "`group` long, start long, node long")).collect()
    assert len(out) == 4 * 11 and all(r.a >> 20 == r.b >> 20 for r in out)
    assert {n for r in out for n in (r.a, r.b)} == {m[2] for m in members}


def test_crowded_keys_are_narrowed(spark):
    """Thousands of fingerprints that share most of their bits are linked as by comparing all pairs."""
    pick = random.Random(5)
    values = np.array(sorted({0xABCDEF0123456789 ^ sum(1 << pick.randrange(40) for _ in range(9))
                              for _ in range(3000)}), np.uint64)
    root = np.arange(len(values))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            if root[j] != root[i]:
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "node long")
    found = {r.node: r.root for r in components(simhash.link_fingerprints(table, 50)).collect()}
    pairs = {(int(r), found.get(int(v), int(v))) for r, v in zip(root, values.view(np.int64))}
    assert 1 < len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) < len(values)


def test_fingerprints_equal_their_definition(monkeypatch):
    """A bit is set if it is in over half the hashes of three-word runs; long texts are counted in chunks."""
    pick = random.Random(8)
    texts = ["", " \t", "One", "one two", "A b C d", "x " * 500] + [
        " ".join(pick.choices(WORDS, k=pick.randrange(1, 200))) for _ in range(20)]
    expected = []
    for text in texts:
        words = re.findall("[^ \t-\r]+", lower(text))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
        expected.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    for chunk in (7, simhash.CHUNK):
        monkeypatch.setattr(simhash, "CHUNK", chunk)
        assert simhash.fingerprints([t.encode() for t in texts]).view(np.uint64).tolist() == expected


def test_one_document_of_each_group_stays(spark):
    """Rows without an id and repeated rows of the smallest id stay too."""
    text = "ships sail to the far islands when the wind turns"
    rows = [(3, text), (2, text), (2, text), (None, text), (9, "something else entirely"), (None, None)]
    out = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in out) == ["2", "2", "9", "None", "None"]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (600, 600)]
    out = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in out} == {**{i: 0 for i in range(1, 201)}, 501: 500}
