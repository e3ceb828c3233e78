"""Alignment and verdict rules of the comparison, on small hand-built sides."""
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from twinbook.operators import compare, report


KEYS = ["k"]
PAIRS = [("t", "d")]


def _sides(spark, tool_rows, db_rows):
    tool = spark.createDataFrame(tool_rows, "k STRING, t STRING")
    db = spark.createDataFrame(db_rows, "k STRING, d DECIMAL(18,2)")
    return tool, db


def _by_key(df):
    return {r["k"]: r for r in df.collect()}


def test_verdict_table(spark):
    # (tool, db) per key; None marks a null value, absent keys are left out.
    tool_rows = [("a", "9"), ("b", "1.01"), ("c", "10001"), ("d", "4"), ("e", "0"),
                 ("f", None), ("g", None), ("h", "5"), ("j", "0")]
    db_rows = [("a", D(8)), ("b", D(1)), ("c", D(10000)), ("d", D(0)), ("e", D(0)),
               ("f", None), ("g", D(0)), ("h", None), ("i", D(5))]
    tool, db = _sides(spark, tool_rows, db_rows)
    out = compare.with_exception(compare.reconcile_long(tool, db, KEYS, PAIRS, 0.01))
    r = _by_key(out)
    expect = {  # key: (presence, diff, passed, diff_rate, exception)
        "a": ("both", D(1), False, 0.125, True),
        "b": ("both", D("0.01"), True, 0.01, True),
        "c": ("both", D(1), False, 0.0001, False),
        "d": ("both", D(4), False, 1.0, True),
        "e": ("both", D(0), True, None, False),
        "f": ("both", None, True, None, False),
        "g": ("both", None, False, None, False),
        "h": ("both", None, False, 1.0, True),
        "i": ("db_only", None, False, 1.0, True),
        "j": ("tool_only", None, False, None, False),
    }
    assert set(r) == set(expect)
    for k, (pres, diff, passed, rate, exc) in expect.items():
        row = r[k]
        assert row["presence"] == pres, k
        assert (row["diff"] is None) == (diff is None), k
        if diff is not None:
            assert row["diff"] == diff, k
        assert row["passed"] is passed, k
        if rate is None:
            assert row["diff_rate"] is None, k
        else:
            assert row["diff_rate"] == pytest.approx(rate), k
        assert row["exception"] is exc, k


def test_keys_as_text_and_presums(spark):
    # The same key written as text and as a number aligns; tool rows are summed.
    tool = spark.createDataFrame([(101, "10"), (101, "5")], "k INT, t STRING")
    db = spark.createDataFrame([("101", D(15))], "k STRING, d DECIMAL(18,2)")
    out = compare.reconcile_long(tool, db, KEYS, PAIRS).collect()
    assert len(out) == 1 and out[0]["passed"] and out[0]["tool_value"] == D(15)


def test_null_keys_match_and_untrimmed_keys_differ(spark):
    tool = spark.createDataFrame([(None, "1"), ("A ", "2")], "k STRING, t STRING")
    db = spark.createDataFrame([(None, D(1)), ("A", D(2))], "k STRING, d DECIMAL(18,2)")
    rows = compare.reconcile_long(tool, db, KEYS, PAIRS).collect()
    pres = {r["k"]: r["presence"] for r in rows}
    assert pres == {None: "both", "A ": "tool_only", "A": "db_only"}


def test_numbers_that_are_not_numerals_become_null(spark):
    tool = spark.createDataFrame(
        [("a", " 1.20 "), ("b", "--"), ("c", "1,234.50"), ("d", "7%"), ("e", ""), ("f", "1e3")],
        "k STRING, t STRING")
    db = spark.createDataFrame([], "k STRING, d DECIMAL(18,2)")
    r = _by_key(compare.reconcile_long(tool, db, KEYS, PAIRS))
    assert r["a"]["tool_value"] == D("1.2")
    assert r["f"]["tool_value"] == D(1000)
    for k in "bcde":
        assert r[k]["tool_value"] is None


def test_swapping_sides_swaps_presence(spark):
    a = spark.createDataFrame([("x", "1"), ("y", "2")], "k STRING, v STRING")
    b = spark.createDataFrame([("y", "2"), ("z", "3")], "k STRING, v STRING")
    p = [("v", "v")]
    ab = {r["k"]: r["presence"] for r in compare.reconcile_long(a, b, KEYS, p).collect()}
    ba = {r["k"]: r["presence"] for r in compare.reconcile_long(b, a, KEYS, p).collect()}
    flip = {"both": "both", "tool_only": "db_only", "db_only": "tool_only"}
    assert ba == {k: flip[v] for k, v in ab.items()}


def test_self_comparison_passes(spark):
    a = spark.createDataFrame([("x", "1.5"), ("x", None), (None, "2"), ("y", None)],
                              "k STRING, v STRING")
    rows = compare.reconcile_long(a, a, KEYS, [("v", "v")]).collect()
    assert rows and all(r["passed"] for r in rows)


def test_empty_tool_side_gives_db_only_rows(spark):
    tool = spark.createDataFrame([], "k STRING, t STRING")
    db = spark.createDataFrame([("x", D(5))], "k STRING, d DECIMAL(18,2)")
    rows = compare.reconcile_long(tool, db, KEYS, PAIRS).collect()
    assert len(rows) == 1 and rows[0]["presence"] == "db_only" and not rows[0]["passed"]
    assert rows[0]["diff"] is None


def test_grand_total_and_empty_sides(spark):
    tool = spark.createDataFrame([("x", "1"), ("y", None)], "k STRING, t STRING")
    db = spark.createDataFrame([("x", None)], "k STRING, d DECIMAL(18,2)")
    rows = compare.grand_total(tool, db, PAIRS).collect()
    assert len(rows) == 1 and rows[0]["tool_value"] == D(1) and rows[0]["db_value"] is None
    empty_t = spark.createDataFrame([], "k STRING, t STRING")
    empty_d = spark.createDataFrame([], "k STRING, d DECIMAL(18,2)")
    assert compare.grand_total(empty_t, empty_d, PAIRS).count() == 0


def test_wide_and_keys(spark):
    tool, db = _sides(spark, [("a", "1"), ("b", "2")], [("a", D(1)), ("c", D(3))])
    wide = _by_key(compare.reconcile_wide(tool, db, KEYS, PAIRS))
    assert wide["a"]["row_status"] == "pass" and wide["b"]["row_status"] == "fail"
    assert wide["a"]["t__d_passed"] is True and wide["c"]["db_d"] == D(3)
    keys = _by_key(compare.reconcile_keys(tool, db, KEYS))
    assert keys["a"]["passed"] and not keys["b"]["passed"] and keys["c"]["presence"] == "db_only"


def test_per_metric_grain(spark):
    # Two skus under one shop: volume is compared per shop, stock per sku.
    tool = spark.createDataFrame([("s", "A", "1", "5"), ("s", "B", "2", "7")],
                                 "shop STRING, sku STRING, vol STRING, stock STRING")
    db = spark.createDataFrame([("s", "A", 3, 5), ("s", "B", 0, 7)],
                               "shop STRING, sku STRING, vol INT, stock INT")
    grains = [compare.Grain(("shop",), (("vol", "vol"),)),
              compare.Grain(("shop", "sku"), (("stock", "stock"),))]
    rows = compare.reconcile_by_grain(tool, db, ["shop", "sku"], grains).collect()
    vol = [r for r in rows if r["tool_field"] == "vol"]
    stock = [r for r in rows if r["tool_field"] == "stock"]
    assert len(vol) == 1 and vol[0]["sku"] is None and vol[0]["tool_value"] == D(3)
    assert sorted(r["tool_value"] for r in stock) == [D(5), D(7)]
    assert all(r["passed"] for r in rows)


def test_summaries_keep_metrics_without_rows(spark):
    tool, db = _sides(spark, [("a", "1"), ("b", "9")], [("a", D(1)), ("b", D(8))])
    long = compare.reconcile_long(tool, db, KEYS, PAIRS)
    ms = compare.metric_summary(long, PAIRS + [("x", "y")]).collect()
    by = {r["metric"]: r for r in ms}
    assert by["t"]["failed_rows"] == 1 and not by["t"]["passed"]
    assert by["x"]["total_rows"] == 0 and by["x"]["passed"]
    cs = compare.case_summary(long, KEYS).collect()[0]
    assert (cs["total_rows"], cs["failed_rows"], cs["passed"]) == (2, 1, False)


def test_ranked_report_order(spark):
    # Rows (10, 5), (9, 8), (4, 0) in failures-first order rank first, third, second.
    tool, db = _sides(spark, [("k1", "10"), ("k2", "9"), ("k3", "4")],
                      [("k1", D(5)), ("k2", D(8)), ("k3", D(0))])
    long = compare.reconcile_long(tool, db, KEYS, PAIRS)
    pos = {r["k"]: r["position"] for r in report.ranked_report(long, KEYS).collect()}
    assert pos == {"k1": 1, "k3": 2, "k2": 3}
    logs = compare.run_log_rows(long, PAIRS, "c", "t", "wh.x").collect()
    assert logs[0]["exception_count"] == 3 and logs[0]["metric"] == "d"


def test_rank_within_matches_a_window(spark):
    from pyspark.sql.window import Window
    import random
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g STRING, v INT, id INT")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in report.rank_within(df, ["g"], order).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_tool_key_scope_on_the_aligned_table(spark):
    # Db keys count only where the tool side has the same trimmed (shop, sku);
    # blank skus never match.
    tool = spark.createDataFrame([("1", "A ", "5"), ("2", " ", "1")], "s STRING, k STRING, t STRING")
    db = spark.createDataFrame([("1", "A", D(5)), ("1", "B", D(2)), ("2", " ", D(1)), ("3", "A", D(9))],
                               "s STRING, k STRING, d DECIMAL(18,2)")
    rows = compare.reconcile_long(tool, db, ["s", "k"], PAIRS, scope_keys=["s", "k"]).collect()
    got = {(r["s"], r["k"]): (r["presence"], r["db_value"]) for r in rows}
    assert got == {("1", "A "): ("tool_only", None), ("1", "A"): ("db_only", D(5)),
                   ("2", " "): ("tool_only", None)}


def test_failures_come_first(spark):
    """Each metric's rows: failed keys, then the others, both by key with missing keys last."""
    rows = [("t", "b", True), ("t", None, False), ("t", "c", False), ("t", "a", True), ("t", None, True),
            ("u", "b", False), ("u", "a", True)]
    long = spark.createDataFrame(rows, "tool_field STRING, k STRING, passed BOOLEAN").selectExpr(
        "*", "'1' AS tool_value", "'2' AS db_value", "1 AS diff")
    out = report.failures_first(long, KEYS).orderBy("tool_field", "position").collect()
    assert [(r.tool_field, r.position, r.k, r.passed) for r in out] == [
        ("t", 1, "c", False), ("t", 2, None, False), ("t", 3, "a", True), ("t", 4, "b", True), ("t", 5, None, True),
        ("u", 1, "b", False), ("u", 2, "a", True)]


def test_many_text_metrics_make_code_that_the_jvm_compiles(spark):
    names = [f"m{i}" for i in range(22)]
    rows = spark.createDataFrame([("a", *["1.5"] * 21, "--"), ("a", *["2"] * 22)], ["k", *names])
    sums = compare.side_sums(rows, rows, ["k"], [(m, m) for m in names]).collect()
    assert [sums[0][f"{s}{i}"] for i in range(22) for s in ("_t", "_d")] == [D("3.5")] * 42 + [D(2)] * 2
    plan = compare.aligned(rows, ["k"], names, "tool")._jdf.queryExecution()
    stages = plan.debug().codegenToSeq()
    longest = max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
    assert longest < 8000                                     # HotSpot only interprets longer methods
