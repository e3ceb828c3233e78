"""Secrets in texts; every credential here is made up for the test."""
import re

import numpy as np
import pytest

from twinbook.llm import secrets

WORDS = "the reader opens each table and keeps whatever rows still match after every filter was applied".split()
KEY = "q8Zr2LwX0vTn5KdY7bHs3GfJ"


@pytest.fixture(scope="module")
def ratios(spark):
    random = np.random.default_rng(2)
    docs = spark.createDataFrame([(i, " ".join(random.choice(WORDS, 60))) for i in range(50)], "doc_id long, text string")
    return secrets.fit(secrets.labelled_strings(docs))


def scanned(spark, ratios, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r for r in sorted(secrets.find_secrets(docs, ratios).collect())]


def test_patterns(spark, ratios):
    hexes = "0123456789abcdef" * 2
    texts = ["PassWord = 'hunter2hunter2' ok", "api_key:short", "x AKIAABCDEFGHIJKL AKIASHORT", hexes + "f0", hexes[1:],
             f'é token="{hexes}"', "toKen=abcdefgh12", "secret=abc secret=abcdefgh", None, ""]
    found = scanned(spark, ratios, texts)
    assert [r.pattern_spans for r in found] == [
        "assign:0:26", "", "access:2:18", "hex:0:34", "", "assign:2:41,hex:9:41", "", "assign:11:26", "", ""]
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found][5:6] == [(1, 0, 1)]
    assert found[5].redacted == 'é [assign]"' and found[8].redacted == ""


def test_random_runs_are_found_and_identifiers_are_not(spark, ratios):
    plain = ["KeepEveryMatchingTableRowAfterFilter", "table/rows/still/matching/the/filter", "12345678901234567890",
             "the_reader_opens_every_table", "n" * 50_000, "-" * 40, "=-" * 30]
    found = scanned(spark, ratios, [f"see {KEY}, or not", *plain, f"token={KEY}"])
    assert [r.spans for r in found] == [f"random:4:{4 + len(KEY)}", "", "", "", "", "", "", "", f"assign:0:{6 + len(KEY)}"]
    assert found[0].redacted == "see [random], or not"


def test_held_out_accuracy(ratios):
    held_out = secrets.random_strings(200, seed=99)
    caught = np.mean([bool(secrets.random_spans(s, ratios)) for s in held_out])
    random = np.random.default_rng(4)
    plain = ["".join(w.capitalize() for w in random.choice(WORDS, 5)) for _ in range(600)]
    assert secrets.random_spans("".join(held_out), ratios)             # a very long one
    assert caught > 0.97 and np.mean([bool(secrets.random_spans(s, ratios)) for s in plain]) < 0.01


def test_a_model_without_ordinary_strings_is_defined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = secrets.fit(secrets.labelled_strings(empty))
    assert np.isfinite(model).all()
    assert secrets.find_secrets(empty, model).collect() == []


def test_patterns_equal_the_plain_rules(ratios):
    random = np.random.default_rng(6)
    pieces = ["token", "=", ":", " ", '"', "api", "key", "_", "secret", "abcdef01", "AKIA", "0123456789ABCDEF", "0a1b2c3d4e5f" * 3]
    plain = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                       re.IGNORECASE | re.ASCII)
    for _ in range(300):
        text = "".join(random.choice(pieces, 30))
        want = [("assign", *m.span()) for m in plain.finditer(text) if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert secrets.pattern_spans(text) == want
