"""Published case results: reruns, several cases at once and late loads, on made-up tables."""
import json
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from twinbook.plans import cases, jobs, profile, runner
from twinbook.session import work_dir
from twinbook.sources import versions
from twinbook.sources.tables import Tables

RESPONSES = ("response_id BIGINT, request_id STRING, user_key STRING, tool_name STRING, arguments STRING, "
             "shop_values ARRAY<STRING>, page_no INT, page_value INT, attempt INT, status STRING, payload STRING, "
             "seconds DOUBLE, fetched_at TIMESTAMP")
LISTING = ("fetch_id BIGINT, requested_sid BIGINT, sid BIGINT, store_id BIGINT, asin STRING, amz_product_id STRING, "
           "msku STRING, seller_sku STRING, local_sku STRING, declared_total INT, fetched_at TIMESTAMP")
SETTLED = ("sid BIGINT, msku STRING, settlement_date DATE, settlement_sales_amount DECIMAL(18,2), "
           "settlement_units BIGINT, settlement_promotion_discount DECIMAL(18,2), settlement_gross_profit DECIMAL(18,2), "
           "loaded_at TIMESTAMP_NTZ")
EARLY, LATE = datetime(2026, 4, 2), datetime(2027, 1, 5)


def settled(sku, amount, loaded=EARLY, shop=7):
    return shop, sku, date(2026, 3, 5), D(amount), 1, D(0), None, loaded


def record(sku, amount, **more):
    return {"sid": 7, "msku": sku, "reportDateMonth": "2026-03", "totalSalesAmount": amount, "totalSalesQuantity": 1,
            "promotionalRebates": 0, "grossProfit": "--", **more}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    stock = {"sid": "7", "seller_sku": "a", "fnsku": "X1", **{q: 4 for q in cases.STOCK_QUANTITIES}}

    def call(number, tool, records):
        return (number, f"r{number}", "u", tool, '{"start_date": "2026-03-01"}', ["7"], 1, 1, 1, "ok",
                json.dumps(records), 0.1, None)
    tables = {
        "tool_responses": ([call(1, "settlement_report", [record("a", 10), record("b", "5"), record("-", 1),
                                                          record("unlisted", 1)]),
                            call(2, "fba_stock_list", [stock])], RESPONSES),
        "roster_replies": ([(1, "u", 1, "shop_list", "- sid: 7, name: Shop, country: DE", datetime(2026, 1, 1))],
                           "reply_id BIGINT, user_key STRING, user_ord INT, tool_name STRING, body STRING, fetched_at TIMESTAMP"),
        "listing_records": ([(1, 7, 7, None, None, None, sku, None, None, 3, datetime(2026, 1, 1)) for sku in "abc"],
                            LISTING),
        "settlement_daily": ([settled("a", 8), settled("a", 2, LATE), settled("b", 5), settled("b", 1, LATE),
                              settled("c", 3), settled("a", 9, shop=8)], SETTLED),
        "fba_stock": ([(7, "a", "X1", *[4 if i else None for i in range(12)])],
                      "sid BIGINT, msku STRING, fnsku STRING, " + ", ".join(
                          f"{db} BIGINT" for _, db in cases.INVENTORY_PAIRS)),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_two_cases_on_the_same_tables_and_a_rerun_equal_fresh_runs(spark, folder):
    fresh = {c: rows(runner.run_case(Tables(spark, folder), c, work_dir(spark, "fresh")))
             for c in ("settlement_reconcile", "inventory_reconcile")}
    shared, out = Tables(spark, folder), work_dir(spark, "shared")
    for case in ("settlement_reconcile", "inventory_reconcile", "settlement_reconcile"):
        assert rows(runner.run_case(shared, case, out)) == fresh[case] and fresh[case]
    detail = versions.current(spark, out, "detail")
    assert detail.count() == sum(map(len, fresh.values()))
    assert {r.period for r in detail.collect()} == {cases.PERIOD}
    assert versions.current(spark, out, "run_log").count() == 4 + 12
    assert spark.read.parquet(f"{out}/run_log").count() == 4 + 12 + 4        # the log keeps earlier runs
    settlement = {(r.msku, r.tool_field): (r.tool_value, r.db_value, r.passed) for r in versions.current(
        spark, out, "long", runner.result_name(cases.SETTLEMENT)).where("presence = 'both'").collect()}
    assert settlement["a", "totalSalesAmount"] == (10, 10, True)
    assert settlement["b", "totalSalesAmount"] == (5, 6, False)


def test_an_empty_rerun_replaces_the_result(spark, folder):
    out, t = work_dir(spark, "empty"), Tables(spark, folder)
    runner.run_case(t, "inventory_reconcile", out)
    runner.run_case(t, "settlement_reconcile", out)
    nothing = Tables(spark, folder).replacing(tool_responses=t.tool_responses.limit(0),
                                              settlement_daily=t.settlement_daily.limit(0))
    assert runner.run_case(nothing, "settlement_reconcile", out).count() == 0
    kept = versions.current(spark, out, "detail")
    assert {r.case_name for r in kept.collect()} == {cases.INVENTORY.name}
    name = runner.result_name(cases.SETTLEMENT)
    assert versions.current(spark, out, "detail", name).collect() == []
    summary = versions.current(spark, out, "case_summary", name).collect()
    assert [tuple(r) for r in summary] == [(True, 0, 0, 0, 0)]


def test_a_result_shows_only_once_it_is_published(spark, tmp_path):
    path = str(tmp_path)
    assert versions.current(spark, path, "t") is None
    first = versions.Result(spark, path, "a")
    first.write(spark.range(3), "t")
    assert versions.current(spark, path, "t") is None
    first.publish()
    stopped = versions.Result(spark, path, "a")
    stopped.write(spark.range(9), "t")                                       # never published
    other = versions.Result(spark, path, "b")
    other.write(spark.range(2).selectExpr("'x' AS word", "id"), "t", "word")
    other.publish()
    assert versions.current(spark, path, "t", "a").count() == 3
    assert rows(versions.current(spark, path, "t")) == [(0, "x"), (0, None), (1, "x"), (1, None), (2, None)]
    assert versions.current(spark, path, "t", "c") is None and versions.current(spark, path, "s", "a") is None


def test_clean_profile_counts(spark, folder):
    found = profile.clean_profile(Tables(spark, folder), work_dir(spark, "profile"))
    assert {tuple(r) for r in found.collect()} == {
        (f, 4, 2, 2, 2) for f, _ in cases.SETTLEMENT_PAIRS}                  # '--' is present, though no number


def test_suite_and_summary(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    log, verdicts = jobs.case_suite(spark, base).collect(), jobs.suite_summary(spark, base).collect()
    names = {spec.name: spec for spec, _ in cases.CASES.values()}
    assert len(log) == sum(len(s.pairs) for s in names.values()) and {r.case_name for r in verdicts} == set(names)
    for verdict in verdicts:
        own = [r for r in log if r.case_name == verdict.case_name]
        assert {(r.tool_field, r.db_field) for r in own} == set(names[verdict.case_name].pairs)
        assert {r.result_count for r in own} == {verdict.total_rows}         # every pair has a row for every key
        assert verdict.passed == (verdict.failed_rows == 0)


def test_a_case_reads_the_stored_calls_of_its_own_tool(spark, folder, tmp_path):
    tables, tool = Tables(spark, folder), cases.SETTLEMENT.tool_name
    stored = runner.store_decoded(tables, str(tmp_path / "calls"), ["settlement_reconcile"])
    assert tables.decoded_calls(tool) is None and stored.decoded_calls(cases.INVENTORY.tool_name) is None
    kept = spark.read.parquet(str(tmp_path / "calls" / tool))
    assert {r.tool_name for r in kept.select("tool_name").collect()} == {tool}
    assert cases.run_reconcile(stored, "settlement_reconcile").exceptAll(
        cases.run_reconcile(tables, "settlement_reconcile")).isEmpty()
