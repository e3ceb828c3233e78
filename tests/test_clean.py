"""Cleaning rules on small hand-built records."""
from pyspark.sql import functions as F

from twinbook.operators import clean


def test_category_filter_ignores_case_and_padding(spark):
    df = spark.createDataFrame([(1, "sp"), (2, " SP\t"), (3, "　Sp"), (4, "sb"),
                                (5, None), (6, "s p")], "i INT, sponsored_type STRING")
    assert sorted(r["i"] for r in clean.filter_category(df).collect()) == [1, 2, 3]


def test_fallback_and_total_rows(spark):
    df = spark.createDataFrame([(1, None, "k1", "p"), (2, "", "k2", " "), (3, " ", "k3", "p"),
                                (4, "t4", "k4", "-")],
                               "i INT, target_id STRING, keyword_id STRING, profile_id STRING")
    out = {r["i"]: r for r in clean.fallback_column(df).collect()}
    assert out[1]["target_id"] == "k1" and out[1]["from_keyword"]
    assert out[2]["target_id"] == "k2" and out[3]["target_id"] == " "
    kept = sorted(r["i"] for r in clean.drop_total_rows(df).collect())
    assert kept == [1, 3, 4]


def test_require_keys(spark):
    df = spark.createDataFrame([(1, "A ", "x"), (2, "-", "x"), (3, " ", "x"), (4, None, "x"),
                                (5, "B", " - ")], "i INT, msku STRING, m STRING")
    out = clean.require_keys(df, ["msku", "m"]).collect()
    assert [(r["i"], r["msku"]) for r in out] == [(1, "A ")]


def test_nested_shop_resolution(spark):
    rows = [
        (1, "A1", "11", None, None, None),
        (2, "A2", "", "[21, 22]", '[{"asin": "A2", "sid": 22}, {"asin": "X", "sid": 21}]', None),
        (3, "A3", None, "31", None, None),
        (4, "A4", None, "[41, 42]", None, '[{"parent_asin": "A4", "sid": 42}]'),
        (5, "A5", None, "[51, 52]", None, None),
        (6, "A6", None, "[61, 61, null]", None, None),
    ]
    df = spark.createDataFrame(rows, "i INT, asin STRING, sid STRING, sids STRING, asins STRING, parent_asins STRING")
    out = {r["i"]: (r["sid"], r["sid_source"]) for r in clean.resolve_nested_key(df).collect()}
    assert out == {1: ("11", "own"), 2: ("22", "asins"), 3: ("31", "sids"),
                   4: ("42", "parent_asins"), 6: ("61", "sids")}


def test_constant_dimensions(spark):
    df = spark.createDataFrame([
        (1, "2026-01", '{"start_date": "2026-03-01", "end_date": "2026-03-31"}'),
        (2, None, '{"start_date": "2026-03-01", "end_date": "2026-03-31"}'),
        (3, None, '{"report_date": "2026-05-02"}'),
        (4, None, '{}')], "i INT, report_date STRING, arguments STRING")
    out = {r["i"]: r["report_date"] for r in clean.constant_dimensions(df).collect()}
    assert out == {1: "2026-01", 2: "2026-03-01 - 2026-03-31", 3: "2026-05-02", 4: None}


def test_registered_cleaner_runs_on_both_sides(spark):
    a = spark.createDataFrame([("x ",)], "msku STRING")
    clean.register_cleaner("tool", "wh.t", lambda d: d.withColumn("msku", F.trim("msku")))
    try:
        t, d = clean.apply_cleaner(a, a, "tool", "wh.t")
        assert t.collect()[0]["msku"] == "x" and d.collect()[0]["msku"] == "x"
    finally:
        clean.unregister_cleaner("tool", "wh.t")
