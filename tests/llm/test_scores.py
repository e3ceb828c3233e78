"""Held-out accuracy of the trained models, and rule-by-rule checks of the filters."""
import os
import random
import re

from pyspark.sql import functions as F

from twinbook.llm import decontaminate, language, link_trust, quality_votes
from twinbook.llm.common import read_table, sample
from twinbook.llm.line_rules import judge


def test_quality_on_unseen_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    both = quality_votes.quality_scores(spark, folder).where("held_out").join(
        read_table(spark, folder, "labels"), "doc_id")
    right = both.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert len(right) == 2 and min(r[1] for r in right) > 0.95


def test_language_of_unseen_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    both = language.document_languages(spark, folder).where("held_out").join(
        read_table(spark, folder, "documents"), "doc_id")
    assert both.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.99


def test_benchmark_windows(spark, monkeypatch):
    """Made-up items of 15, 3 and 1 words, in one block and in several."""
    long = " ".join(f"w{i}" for i in range(15))
    items = spark.createDataFrame([("a", long), ("b", "Red, green-blue!"), ("c", "é")], "item_id string, text string")
    docs = spark.createDataFrame([
        (1, "x " + long[:-4] + " y"), (2, " ".join(f"w{i}" for i in range(12))), (3, "RED GREEN BLUE " * 2 + "é"),
        (4, "red green"), (5, "z " * 61 + "red green blue")], "doc_id long, text string")
    for size in (decontaminate.BLOCK_BYTES, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = decontaminate.scan(docs, items)
        out = {r.doc_id: (r.n_words, len(r.hits), r["items"], r.contaminated) for r in found.collect()}
        assert out == {1: (16, 14, ["a"], True), 2: (12, 0, [], False), 3: (7, 7, ["b", "c"], True),
                       4: (2, 0, [], False), 5: (64, 3, ["b"], False)}
        assert {r.doc_id: r.text for r in decontaminate.cut_hits(found).collect()}[1] == "x  y"


def test_benchmark_hits_equal_brute_force():
    """Few different words, so that windows repeat within and across items."""
    pick = random.Random(4)
    def text(most):
        return " ".join(pick.choices(["a", "B", "ç", "d7", "--"], k=pick.randrange(most)))
    items = [(f"i{n % 50}", text(12)) for n in range(60)] + [(None, text(9)), ("none", None)]
    texts = [text(60) + pick.choice(["", " new ", " a a a a a"]) for _ in range(80)] + ["", "a"]
    words = {t: re.findall("[^\\x00-/:-`{-\x7f]+", t.lower()) for t in texts + [t or "" for _, t in items]}
    expected = []
    for t in texts:
        hit, found = set(), set()
        for item, own in items:
            own = words[own or ""]
            size = min(6, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else ()
            for i in range(len(words[t]) - size + 1):
                if tuple(words[t][i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        expected.append((len(words[t]), sorted(hit), sorted(found - {None})))
    got = decontaminate.find_hits([t.encode() for t in texts], decontaminate.window_table(items, 6))
    assert [(n, h.tolist(), i) for n, h, i in zip(*got)] == expected


def test_line_rules():
    prose = b"Ships sail to the far islands when the wind turns, and come home in autumn with salt and wool. " * 4
    menu = b"Home | News | Sport | Shop | About | Help\n" * 3
    n_words, chars, symbols, doubles, repeated, failed, kept, cleaned = judge(menu + prose)
    assert (n_words, symbols, doubles) == (33 + 76, 15, 2) and failed and not kept and cleaned == prose
    varied = " ".join(f"word{i} follows word{i + 1}" for i in range(40)).encode()
    assert judge(varied)[5:7] == (False, True)
    assert judge(varied + b"\n" + " ".join(f"sign{i}##" for i in range(200)).encode())[5:7] == (False, False)
    assert judge(b"a b c a b c d")[4] == 6 and judge(b"a a a a")[4] == 4 and judge(b"")[:5] == (0, 0, 0, 0, 0)


def test_distrust_follows_links_backwards(spark):
    """Made-up hosts: a farm links only to a blocked site, a shop is linked by a trusted one."""
    def page(n, host, *links):
        return n, f"https://{host}/p", "".join(f'<a href="https://{x}/">' for x in links)
    rows = [page(1, "good.org", "shop.net", "news.net"), page(2, "bad.biz"), page(3, "farm.net", "bad.biz", "bad.biz"),
            page(4, "shop.net", "bad.biz", "other.net"), page(5, "news.net"), page(6, "lone.net"), page(7, "other.net")]
    rules = [link_trust.Rule("allow", "good.org", "/"), link_trust.Rule("block", "bad.biz", "/")]
    out = link_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert {r.host for r in out.collect() if r.verdict == "block"} == {"bad.biz", "farm.net"}


def test_distrust_reaches_distant_hosts(spark):
    """Made-up hosts: a chain of 15 leads to a blocked site, 200 others have no links."""
    chain = [f"h{i}.net" for i in range(15)] + ["bad.biz"]
    rows = [(f"https://{a}/", f'<a href="https://{b}/">') for a, b in zip(chain, chain[1:])]
    rows += [(f"https://{host}/", "") for host in ["bad.biz", *(f"lone{i}.net" for i in range(200))]]
    out = link_trust.judge_pages(spark.createDataFrame(rows, "url string, html string"),
                                 [link_trust.Rule("block", "bad.biz", "/")])
    assert {r.host for r in out.collect() if r.verdict == "block"} == set(chain)


def test_menus_and_lines_without_sentences_go():
    prose = b"This line is a sentence of some length. " * 10
    menu = b"Home\nAbout us\n\nProducts and prices\nContact"
    assert judge(menu + b"\n" + prose)[7] == b"\n" + prose
    heading = b"Chapter one\n" + prose + b"\nThe end\n" + prose          # short lines on their own stay
    assert judge(heading)[7] == heading
    assert judge(b"red green blue black white pink grey brown cyan\n" + prose)[7] == prose


def counted_by_hand(text):
    """The counts of ``judge`` from their definitions alone."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    doubles = sum(line in lines[:i] for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), doubles, len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_line_rule_counts_equal_their_definitions():
    pick = random.Random(8)
    parts = ["a", "b", "é日", "#x|", "\n", " ", "\t", "\u00a0", ". ", "a b c d\n", "\x1c", "\x0b"]
    for size in (0, 1, 5, 30, 200) * 12:
        text = "".join(pick.choices(parts, k=size))
        assert judge(text.encode())[:6] == counted_by_hand(text), text


def test_models_do_not_depend_on_how_rows_are_stored(spark):
    """More labelled rows than the models learn from, in two partitionings: the same sample, the same languages."""
    rows = spark.range(9000).selectExpr(
        "id AS doc_id", "concat(if(id % 2 = 0, 'the cat and the dog ', 'der hund und die katze '), id) AS text",
        "if(id % 2 = 0, 'en', 'de') AS lang")
    found = []
    for stored in (rows.repartition(3), rows.repartition(11, "text")):
        chosen = sample(stored, 4000)
        found.append((sorted(r.doc_id for r in chosen.collect()), language.fit(stored).weights.tobytes()))
    assert found[0] == found[1] and len(found[0][0]) == 4000
