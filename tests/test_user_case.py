"""Cases from a caller's specification, stored snapshots, and small jobs, on made-up rows."""
import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from twinbook.operators import report, scope
from twinbook.operators.compare import Grain
from twinbook.plans import jobs, runner
from twinbook.session import work_dir
from twinbook.sources import roster, versions
from twinbook.sources.tables import Tables

RESPONSES = ("response_id BIGINT, request_id STRING, user_key STRING, tool_name STRING, arguments STRING, "
             "shop_values ARRAY<STRING>, page_no INT, page_value INT, attempt INT, status STRING, payload STRING, "
             "seconds DOUBLE, fetched_at TIMESTAMP")
RECORDS = """[
 {"sid": 7, "msku": " ab-1", "reportDateMonth": "2026-03", "totalSalesAmount": "10.10", "totalSalesQuantity": 2, "promotionalRebates": -1},
 {"sid": 7, "msku": "AB-1 ", "reportDateMonth": "2026-03", "totalSalesAmount": 5, "totalSalesQuantity": "1", "promotionalRebates": -1},
 {"sid": 7, "msku": "-", "reportDateMonth": "2026-03", "totalSalesAmount": 99, "totalSalesQuantity": 9, "promotionalRebates": -9}]"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")

    def call(number, request, status, payload):
        return number, request, "u", "settlement_report", "{}", ["7"], number, 1, 1, status, payload, 0.1, None
    tables = {
        "tool_responses": ([call(1, "a", "ok", RECORDS), call(2, "b", "ok", RECORDS), call(3, "b", "timeout", None)],
                           RESPONSES),
        "roster_replies": ([(1, "u", 1, "shop_list", "- sid: 7, name: Shop, country: DE", datetime(2026, 1, 1))],
                           "reply_id BIGINT, user_key STRING, user_ord INT, tool_name STRING, body STRING, fetched_at TIMESTAMP"),
        "order_report_daily": ([
            (7, "ab-1", date(2026, 3, 2), Decimal("15.10"), 2, Decimal("-2.00")),
            (7, "X", date(2026, 3, 9), Decimal("4.00"), 1, Decimal("0.00")),
            (7, "X", date(2025, 3, 9), Decimal("4.00"), 1, Decimal("0.00")),
            (8, "ab-1", date(2026, 3, 2), Decimal("1.00"), 1, None)],
            "sid BIGINT, msku STRING, report_date DATE, order_net_sales_amount DECIMAL(18,2), order_units BIGINT, "
            "order_promotion_discount DECIMAL(18,2)"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def test_a_case_from_its_specification_alone(spark, folder):
    out = work_dir(spark, "case")
    long = runner.run_case(Tables(spark, folder), jobs.SETTLED_AGAINST_ORDERED, out)
    found = {(r.msku, r.tool_field): (r.tool_value, r.db_value, r.presence == "both", r.passed) for r in long.collect()}
    assert found == {
        ("AB-1", "totalSalesAmount"): (Decimal("15.1"), Decimal("15.1"), True, True),
        ("AB-1", "totalSalesQuantity"): (3, 2, True, False),
        ("X", "totalSalesAmount"): (None, 4, False, False), ("X", "totalSalesQuantity"): (None, 1, False, False),
        (None, "promotionalRebates"): (-2, -2, True, True)}
    assert versions.current(spark, out, "detail").count() == 5
    assert versions.current(spark, out, "run_log").count() == 3
    assert [r.request_id for r in versions.current(spark, out, "skipped").collect()] == ["b"]
    # Metrics of different grains: the verdict counts keys of every metric.
    assert [tuple(r) for r in versions.current(spark, out, "case_summary").collect()] == [(False, 5, 3, 0, 2)]
    for name in ("metric_summary", "context", "rejects"):
        assert versions.current(spark, out, name).count()


def test_a_case_scoped_to_the_tool_keys_at_every_grain(spark, folder):
    """Sku X is not reported by the tool, so it counts neither alone nor in its shop's total."""
    case = replace(jobs.SETTLED_AGAINST_ORDERED, scope_keys=("sid", "msku"), tool_arguments=("market",),
                   tool_keys=jobs.SETTLED_AGAINST_ORDERED.tool_keys | {"month": "coalesce(market, reportDateMonth)"},
                   grains=(Grain(("sid", "msku", "month"), (("totalSalesQuantity", "order_units"),)),
                           Grain(("sid", "month"), (("totalSalesAmount", "order_net_sales_amount"),))))
    found = runner.run_case(Tables(spark, folder), case, work_dir(spark, "scoped")).collect()
    assert {(r.msku, r.tool_field, r.tool_value, r.db_value) for r in found} == {
        ("AB-1", "totalSalesQuantity", 3, 2), (None, "totalSalesAmount", Decimal("15.1"), Decimal("15.1"))}


def test_settlement_writes_every_report(spark, data_dir):
    out = work_dir(spark, "settlement")
    long = runner.run_case(Tables(spark, f"{data_dir}/sf0.001"), "settlement_reconcile", out)
    assert long.count() == versions.current(spark, out, "detail").count() > 0
    for name in ("metric_summary", "case_summary", "context", "rejects", "db_excluded", "db_outside_roster"):
        assert versions.current(spark, out, name).count(), name
    assert versions.current(spark, out, "skipped").count() == 0        # no settlement batch timed out here
    assert versions.current(spark, out, "run_log").count() == 4


def test_listings_are_merged_into_the_stored_snapshot(spark, tmp_path):
    schema = ("fetch_id BIGINT, requested_sid BIGINT, sid BIGINT, store_id BIGINT, asin STRING, amz_product_id STRING, "
              "msku STRING, seller_sku STRING, local_sku STRING, declared_total INT, fetched_at TIMESTAMP")

    def line(fetch, shop, sku, total=1, sid=None):
        return fetch, shop, sid, None, None, None, sku, None, None, total, datetime(2026, 1, fetch)
    early, late = [line(1, 7, "a"), line(2, 8, "b", 5), line(2, 8, "a", 5, sid=7)], [line(3, 7, "-"), line(4, 9, "c")]
    seen = []
    for n, parts in enumerate(([early, late, late], [late, early], [early + late])):
        for part in parts:
            fetched = scope.store_listings(spark.createDataFrame(part, schema), f"{tmp_path}/{n}")
        seen.append({tuple(r) for r in scope.snapshot_view(fetched).collect()})
        assert [tuple(r) for r in scope.incomplete_shops(fetched).collect()] == [(8, 2)]
    assert seen == [{("8", "msku", "b", 2, False), ("7", "msku", "a", 2, False), ("9", "msku", "c", 4, True)}] * 3


def test_roster_rejects_are_kept(spark, data_dir, tmp_path):
    replies = spark.read.parquet(f"{data_dir}/sf0.001/roster_replies.parquet")
    assert roster.store_rosters(replies, f"{tmp_path}/roster").count()
    rejects = spark.read.parquet(f"{tmp_path}/roster-rejects")
    assert rejects.count() and not rejects.where("sid is not null or profile_id is not null").count()


def test_period_labels(spark):
    """The first page's dates name the period, whatever the arguments are called."""
    cases = {'{"start_date": "2026-01-01", "end_date": "2026-01-31"}': "2026年1月",
             '{"startDate": "2026-01-01", "endDate": "2026-03-31"}': "2026年1月-2026年3月",
             '{"report_date": "2026-05-01 - 2026-06-30"}': "2026年5月-2026年6月", "{}": "unknown_period"}
    calls = spark.createDataFrame([(i, str(i), "t", a, 1, 1) for i, a in enumerate(cases)],
                                  "response_id BIGINT, request_id STRING, tool_name STRING, arguments STRING, page_no INT, attempt INT")
    assert {r.request_id: r.label for r in report.period_label(calls).collect()} == {
        str(i): label for i, label in enumerate(cases.values())}


def test_file_names():
    assert report.file_name("wh.sp_stock_report", "a/b", "2026年1月") == "stock_a_b_2026年1月.xlsx"
    assert report.file_name("wh._report", "x", "y") == "report_x_y.xlsx"
