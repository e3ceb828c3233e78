"""DuckDB SQL stating what some jobs return, used as independent checks.

Each statement reads the input tables (registered as views under their names)
directly, without the library's code paths.  The roster scope is restated
here from the text replies: each user's latest reply that is not JSON, and the
shop ids on its lines.
"""

# Shop ids of the text roster: lines 'sid: <digits>' of each user's latest
# non-JSON 'shop_list' reply.
_ROSTER_SIDS = r"""
WITH roster_reply AS (
  SELECT * FROM roster_replies
  WHERE tool_name = 'shop_list'
    AND NOT coalesce(json_valid(body) AND starts_with(ltrim(body), '{'), false)
), roster_latest AS (
  SELECT * FROM roster_reply
  QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY fetched_at DESC, reply_id DESC) = 1
), roster_lines AS (
  SELECT unnest(regexp_split_to_array(body, '\r\n|\n|\r')) AS line FROM roster_latest
), roster_sids AS (
  SELECT DISTINCT regexp_extract(line, '(?i)\bsid\s*[:：]\s*([0-9]+)', 1) AS sid
  FROM roster_lines
  WHERE regexp_extract(line, '(?i)\bsid\s*[:：]\s*([0-9]+)', 1) <> ''
)
"""

_MONTH_LABEL = ("strftime(date_trunc('month', {d}), '%Y-%m-%d') || ' - ' || "
                "strftime(last_day({d}), '%Y-%m-%d')")

MONTHLY_SETTLEMENT_ROLLUP = _ROSTER_SIDS + """
SELECT sid, msku, strftime(settlement_date, '%Y-%m') AS settlement_date,
       CAST(sum(settlement_sales_amount) AS DECIMAL(28,2)) AS settlement_sales_amount,
       CAST(sum(settlement_units) AS BIGINT) AS settlement_units,
       CAST(sum(settlement_promotion_discount) AS DECIMAL(28,2)) AS settlement_promotion_discount,
       CAST(sum(settlement_gross_profit) AS DECIMAL(28,2)) AS settlement_gross_profit
FROM settlement_daily
WHERE CAST(sid AS VARCHAR) IN (SELECT sid FROM roster_sids)
  AND settlement_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
GROUP BY sid, msku, strftime(settlement_date, '%Y-%m')
"""

# Order metrics in table order; counts are BIGINT, money DECIMAL.
_ORDER_METRICS = ("order_units order_sales_amount order_promotion_discount "
                  "order_net_sales_amount order_count b2b_units b2b_sales_amount "
                  "order_gross_profit return_count ad_impressions ad_clicks ad_cost "
                  "ad_sales_amount ad_order_count sp_ad_cost sb_ad_cost sbv_ad_cost sd_ad_cost "
                  "sp_ad_sales_amount sb_ad_sales_amount sbv_ad_sales_amount "
                  "sd_ad_sales_amount").split()
_ORDER_COUNTS = {"order_units", "order_count", "b2b_units", "return_count", "ad_impressions",
                 "ad_clicks", "ad_order_count"}


def _order_sum(m: str) -> str:
    kind = "BIGINT" if m in _ORDER_COUNTS else "DECIMAL(28,2)"
    return f"CAST(sum({m}) AS {kind}) AS {m}"


ORDER_PERIOD_ROLLUP = _ROSTER_SIDS + "SELECT sid, asin, msku, fnsku, " + _MONTH_LABEL.format(
    d="report_date") + " AS report_date, " + ", ".join(_order_sum(m) for m in _ORDER_METRICS) + """
FROM order_report_daily
WHERE CAST(sid AS VARCHAR) IN (SELECT sid FROM roster_sids)
  AND report_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
GROUP BY ALL
"""

ORDER_SCAN = _ROSTER_SIDS + """
SELECT sid, asin, msku, fnsku, report_date, order_units, order_sales_amount
FROM order_report_daily
WHERE CAST(sid AS VARCHAR) IN (SELECT sid FROM roster_sids)
  AND report_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
"""

SETTLEMENT_IN_ROSTER = _ROSTER_SIDS + """
SELECT * FROM settlement_daily WHERE CAST(sid AS VARCHAR) IN (SELECT sid FROM roster_sids)
"""

_LATEST_ORDER = ("report_date DESC, loaded_at DESC, cate_rank DESC NULLS LAST, "
                 "avg_star DESC NULLS LAST, reviews_count DESC NULLS LAST")

LATEST_TRAFFIC_ROW = f"""
SELECT sid, asin, strftime(report_date, '%Y-%m') AS month, report_date,
       cate_rank, avg_star, reviews_count
FROM traffic_daily
QUALIFY row_number() OVER (
  PARTITION BY sid, asin, strftime(report_date, '%Y-%m') ORDER BY {_LATEST_ORDER}) = 1
"""

_TRAFFIC_SUMS = ("sessions_total sessions_browser sessions_mobile page_views_total "
                 "page_views_browser page_views_mobile").split()

LATEST_TRAFFIC_PLUS_SUMS = _ROSTER_SIDS + f"""
, scoped AS (
  SELECT *, {_MONTH_LABEL.format(d="report_date")} AS period FROM traffic_daily
  WHERE CAST(sid AS VARCHAR) IN (SELECT sid FROM roster_sids)
    AND report_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
), latest AS (
  SELECT sid, asin, period, cate_rank, avg_star, reviews_count FROM scoped
  QUALIFY row_number() OVER (PARTITION BY sid, asin, period ORDER BY {_LATEST_ORDER}) = 1
), sums AS (
  SELECT sid, asin, period, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _TRAFFIC_SUMS)}
  FROM scoped GROUP BY sid, asin, period
)
SELECT s.sid, s.asin, s.period AS report_date, l.cate_rank, l.avg_star, l.reviews_count,
       {", ".join(f"s.{m}" for m in _TRAFFIC_SUMS)}
FROM sums s JOIN latest l ON s.sid = l.sid AND s.asin = l.asin AND s.period = l.period
"""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

LISTING_KEYS = f"""
WITH l AS (
  SELECT CAST(coalesce(sid, store_id, requested_sid) AS VARCHAR) AS shop,
         {_TRIM.format(c="coalesce(nullif(msku, ''), nullif(seller_sku, ''), nullif(local_sku, ''))")} AS sku,
         {_TRIM.format(c="coalesce(nullif(asin, ''), nullif(amz_product_id, ''))")} AS item_asin
  FROM listing_records
)
SELECT DISTINCT 'msku' AS key_field, shop AS sid, sku AS item FROM l
WHERE sku IS NOT NULL AND sku NOT IN ('', '-')
UNION
SELECT DISTINCT 'asin' AS key_field, shop AS sid, item_asin AS item FROM l
WHERE item_asin IS NOT NULL AND item_asin NOT IN ('', '-')
"""

_DISPLAY = ("CASE WHEN {c} IS NULL THEN '' WHEN CAST({c} AS DOUBLE) = floor(CAST({c} AS DOUBLE)) "
            "THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END")

RUN_LOG_LABELS = f"""
WITH s AS (
  SELECT *, regexp_extract(table_name, '([^.]*)$', 1) AS t0,
         regexp_extract(report_file, '([^/]*)$', 1) AS file_name
  FROM run_history
), p AS (
  SELECT *, CASE WHEN starts_with(t0, 'sp_') THEN substr(t0, 4) ELSE t0 END AS t1 FROM s
), q AS (
  SELECT *, CASE WHEN ends_with(t1, '_report') THEN left(t1, length(t1) - 7) ELSE t1 END AS t2,
         CASE WHEN strpos(file_name, '.') > 1 THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1)
              ELSE file_name END AS stem
  FROM p
)
SELECT run_id, case_name, tool_field, db_field,
       CASE WHEN t2 = '' THEN 'report' ELSE t2 END AS prefix,
       stem AS report_stem,
       '查询时间：' || {_DISPLAY.format(c="query_time")} || chr(10) ||
       '查询结果数量：' || {_DISPLAY.format(c="result_count")} || chr(10) ||
       '异常数量：' || {_DISPLAY.format(c="exception_count")} || chr(10) ||
       stem || chr(10) || report_file AS result_text
FROM q
"""

# Months of logged reports with the warehouse rows loaded after their last run.
LATE_WAREHOUSE_LOADS = r"""
WITH log AS (
  SELECT lower(regexp_replace(tool_name, '\s', '', 'g')) AS tool_name,
         lower(regexp_replace(table_name, '\s', '', 'g')) AS table_name, logged_at,
         regexp_extract_all(regexp_extract(report_file, '[^/]*$'), '[0-9]{4}年[0-9]{1,2}月') AS named
  FROM run_history
), covered AS (
  SELECT tool_name, table_name, logged_at, unnest(generate_series(
    strptime(named[1], '%Y年%m月'), strptime(coalesce(named[2], named[1]), '%Y年%m月'), INTERVAL 1 MONTH)) AS month
  FROM log WHERE len(named) > 0
), plan AS (
  SELECT tool_name, table_name, strftime(month, '%Y-%m') AS month, max(logged_at) AS last_logged_at
  FROM covered GROUP BY ALL
), loads AS (
  SELECT 'wh.settlement_daily' AS t, NULL AS tool, settlement_date AS d, loaded_at FROM settlement_daily
  UNION ALL SELECT 'wh.order_report_daily', NULL, report_date, loaded_at FROM order_report_daily
  UNION ALL SELECT 'wh.traffic_daily', NULL, report_date, loaded_at FROM traffic_daily
  UNION ALL SELECT 'wh.ad_report_daily', 'ad_' || report_kind || '_report', report_date, loaded_at FROM ad_report_daily
)
SELECT tool_name, table_name, month, last_logged_at, count(t) AS late_rows, count(t) > 0 AS rerun
FROM plan LEFT JOIN loads ON t = table_name AND coalesce(tool, tool_name) = tool_name
  AND strftime(d, '%Y-%m') = month AND loaded_at > last_logged_at
WHERE table_name IN (SELECT DISTINCT t FROM loads)
GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "monthly_rollup": MONTHLY_SETTLEMENT_ROLLUP,
    "period_rollup": ORDER_PERIOD_ROLLUP,
    "warehouse_scan": ORDER_SCAN,
    "scope_to_roster": SETTLEMENT_IN_ROSTER,
    "latest_row": LATEST_TRAFFIC_ROW,
    "latest_plus_sums": LATEST_TRAFFIC_PLUS_SUMS,
    "listing_keys": LISTING_KEYS,
    "report_labels": RUN_LOG_LABELS,
    "rerun_plan": LATE_WAREHOUSE_LOADS,
}
