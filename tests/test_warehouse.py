"""Warehouse shapes and run-log jobs against rows written by hand."""
from datetime import date, datetime
from decimal import Decimal as D

from twinbook.operators import report, warehouse

LOADED, LATER = datetime(2026, 2, 1), datetime(2026, 2, 9)
TRAFFIC = ("sid BIGINT, asin STRING, report_date DATE, loaded_at TIMESTAMP_NTZ, cate_rank BIGINT, "
           "avg_star DECIMAL(18,2), sessions BIGINT")
HISTORY = ("run_id STRING, case_name STRING, tool_name STRING, table_name STRING, metric STRING, tool_field STRING, "
           "db_field STRING, report_file STRING, query_time DOUBLE, result_count BIGINT, exception_count BIGINT, "
           "logged_at TIMESTAMP_NTZ")


def traffic(spark):
    return spark.createDataFrame([
        (1, "a", date(2026, 1, 30), LATER, 9, D(5), 1),
        (1, "a", date(2026, 1, 31), LOADED, 8, D(5), 2),
        (1, "a", date(2026, 1, 31), LATER, None, D(1), 4),          # loaded last: wins, its null included
        (1, "a", date(2026, 1, 31), LATER, None, None, 8),
        (1, "a", date(2026, 2, 1), LOADED, 3, D(3), 16),
        (1, "a", date(2026, 2, 1), LOADED, 3, D(3), 16),            # a double load counts twice in sums
        (None, "a", date(2026, 1, 1), LOADED, 7, None, None),
        (2, "b", date(2027, 1, 1), LOADED, 6, D(2), 1)], TRAFFIC)


def test_latest_row(spark):
    found = warehouse.latest_row(traffic(spark), ["sid", "asin"], ["cate_rank", "avg_star"])
    assert {tuple(r) for r in found.collect()} == {
        (1, "a", "2026-01", date(2026, 1, 31), None, D(1)), (1, "a", "2026-02", date(2026, 2, 1), 3, D(3)),
        (None, "a", "2026-01", date(2026, 1, 1), 7, None), (2, "b", "2027-01", date(2027, 1, 1), 6, D(2))}


def test_latest_values_with_sums(spark):
    sids = spark.createDataFrame([("1",), ("2",), ("x",), ("01",)], "sid STRING")
    found = warehouse.latest_plus_sums(traffic(spark), sids, ["sid", "asin"], ["cate_rank", "avg_star"], ["sessions"],
                                       "report_date", "2026-01-01", "2026-12-31")
    assert {tuple(r) for r in found.collect()} == {
        (1, "a", "2026-01-01 - 2026-01-31", None, D(1), 15), (1, "a", "2026-02-01 - 2026-02-28", 3, D(3), 32)}


def test_warehouse_scan(spark):
    sids = spark.createDataFrame([("1",), ("2",)], "sid STRING")
    def scan(sids):
        return warehouse.warehouse_scan(spark, traffic(spark), sids, ["sid", "sessions"], "report_date",
                                        "2026-01-31", "2026-02-01").collect()
    assert sorted(tuple(r) for r in scan(sids)) == [(1, 2), (1, 4), (1, 8), (1, 16), (1, 16)]
    assert scan(sids.limit(0)) == []


def history(spark, *logs):
    return spark.createDataFrame([("r", "c", *log) for log in logs], HISTORY)


def test_report_labels(spark):
    found = report.report_labels(history(
        spark, ("t", "wh.sp_stock_report", "m", "f", "d", "out/x_2026年1月.xlsx", 7.0, 12, 0, LOADED),
        ("t", "wh.sp_report", "m", "g", "d", "plain", None, 1, 1, LOADED))).collect()
    assert {(r.tool_field, r.prefix, r.report_stem, r.result_text) for r in found} == {
        ("f", "stock", "x_2026年1月", "查询时间：7\n查询结果数量：12\n异常数量：0\nx_2026年1月\nout/x_2026年1月.xlsx"),
        ("g", "report", "plain", "查询时间：\n查询结果数量：1\n异常数量：1\nplain\nplain")}
