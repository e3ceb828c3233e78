"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the Parquet tables of ``base_dir`` (``tool_responses``,
``roster_replies``, ``listing_records``, the warehouse tables, ``tracker_cells``,
``run_history``) and returns a lazy DataFrame; jobs that store tables write
them under the session's shared work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.functions.period import month_label
from twinbook.functions.text import EXACT, exact, norm_key, strip
from twinbook.functions.verdict import exception_flag, tolerance_passed
from twinbook.operators import clean, compare, report, scope, tracker, warehouse
from twinbook.plans import cases as C
from twinbook.plans import causes, coverage, drilldown, pairing, profile, reruns, runner
from twinbook.plans.user_case import UserCase
from twinbook.sources import envelope, fetch, landing, roster, schema, versions
from twinbook.sources.tables import Tables
from twinbook.session import stable_dir, work_dir

AD_TOOLS = ("ad_keyword_report", "ad_target_report", "ad_search_term_report")
SETTLEMENT_KEYS = ["sid", "msku", "month"]
ORDER_WAREHOUSE_METRICS = [p[1] for p in C.ORDER_PAIRS]


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _records(t: Tables, tools, fields=()) -> DataFrame:
    calls = t.tool_responses.where(F.col("tool_name").isin(*tools))
    recs = envelope.explode_records(envelope.decode(calls), C.CALL_COLUMNS)
    return envelope.record_fields(recs, fields) if fields else recs


# ---------------------------------------------------------------- the cases

def _run_case(spark, base_dir, case):
    """Run a case, write all its reports to a new shared folder, return its stored long table."""
    name = case if isinstance(case, str) else case.table
    return runner.run_case(_t(spark, base_dir), case, work_dir(spark, name))


def settlement_reconcile(spark, base_dir):
    """API settlement records against warehouse settlement per shop, sku and month."""
    return _run_case(spark, base_dir, "settlement_reconcile")


def ad_keyword_reconcile(spark, base_dir):
    """Keyword advertising against the warehouse per shop and monthly period."""
    return _run_case(spark, base_dir, "ad_keyword_reconcile")


def ad_target_reconcile(spark, base_dir):
    """Product-targeting advertising against the warehouse per shop and period."""
    return _run_case(spark, base_dir, "ad_target_reconcile")


def ad_search_term_reconcile(spark, base_dir):
    """Search-term advertising against the warehouse per shop and period."""
    return _run_case(spark, base_dir, "ad_search_term_reconcile")


def order_reconcile(spark, base_dir):
    """Product-performance sales figures against warehouse order rows."""
    return _run_case(spark, base_dir, "order_reconcile")


def traffic_reconcile(spark, base_dir):
    """Product-performance traffic against warehouse traffic (latest-day and sums)."""
    return _run_case(spark, base_dir, "traffic_reconcile")


def inventory_reconcile(spark, base_dir):
    """The API stock list against the warehouse stock snapshot."""
    return _run_case(spark, base_dir, "inventory_reconcile")


def clean_keys(side: DataFrame) -> DataFrame:
    """Text keys without outer white space, skus in upper case; rows with a blank key go."""
    side = side.withColumns({k: strip(F.col(k).cast("string")) for k in SETTLEMENT_KEYS})
    side = side.withColumn("msku", F.upper("msku"))
    for key in SETTLEMENT_KEYS:
        side = side.where(F.col(key).isNotNull() & ~F.col(key).isin("", "-"))
    return side


# Settled sales against ordered sales: discounts are booked per shop, the rest per sku.
SETTLED_AGAINST_ORDERED = UserCase(
    tool_name="settlement_report", table="order_report_daily",
    tool_fields=("sid", "msku", "reportDateMonth"),
    tool_keys={"sid": "sid", "msku": "msku", "month": "reportDateMonth"},
    db_keys={"sid": "sid", "msku": "msku", "month": "date_format(report_date, 'yyyy-MM')"},
    grains=(compare.Grain(("sid", "msku", "month"), (("totalSalesAmount", "order_net_sales_amount"),
                                                     ("totalSalesQuantity", "order_units"))),
            compare.Grain(("sid", "month"), (("promotionalRebates", "order_promotion_discount"),))),
    cleaner=clean_keys, date_column="report_date")


def user_case(spark, base_dir):
    """Settled sales against warehouse orders, a case defined by a specification alone."""
    return _run_case(spark, base_dir, SETTLED_AGAINST_ORDERED)


def rerun_plan(spark, base_dir):
    """Logged cases and months whose result is out of date after late warehouse loads."""
    return reruns.rerun_plan(_t(spark, base_dir))


def rerun_changes(spark, base_dir):
    """Settlement comparisons that warehouse rows loaded since 2027 change; the rerun replaces the stored result."""
    return reruns.rerun_changes(_t(spark, base_dir), work_dir(spark, "rerun"), "2027-01-01")


def shop_coverage(spark, base_dir):
    """Per roster shop, case and month: was it requested, answered for, and loaded?"""
    return coverage.shop_coverage(_t(spark, base_dir))


def difference_causes(spark, base_dir):
    """Failed settlement comparisons with the data fault that explains each."""
    return causes.difference_causes(_t(spark, base_dir), work_dir(spark, "causes"))


def ad_drilldown(spark, base_dir):
    """Failed keyword advertising comparisons from shop down to campaign, ad group and keyword."""
    return drilldown.ad_drilldown(_t(spark, base_dir), work_dir(spark, "drilldown"))


def field_pairing(spark, base_dir):
    """How often each API performance field agrees with each warehouse order metric."""
    return pairing.field_pairing(_t(spark, base_dir))


# ---------------------------------------------------------------- cleaning rules

def filter_category(spark, base_dir):
    """Sponsored-product advertising records only, whatever the case or padding."""
    recs = _records(_t(spark, base_dir), AD_TOOLS, ["sponsored_type"])
    return clean.filter_category(recs).select("response_id", "record_ord", "tool_name",
                                              "sponsored_type")


def fallback_column(spark, base_dir):
    """Targeting records without a target id take the keyword id."""
    recs = _records(_t(spark, base_dir), ["ad_target_report"], ["target_id", "keyword_id"])
    return clean.fallback_column(recs).select("response_id", "record_ord", "target_id",
                                              "keyword_id", "from_keyword")


def drop_total_rows(spark, base_dir):
    """Advertising records without the grand-total rows."""
    recs = _records(_t(spark, base_dir), AD_TOOLS, ["profile_id", "campaign_id"])
    return clean.drop_total_rows(recs).select("response_id", "record_ord", "tool_name",
                                              "profile_id", "campaign_id")


SETTLEMENT_FLAT_FIELDS = ("sid", "msku", "asin", "storeName", "reportDateMonth",
                          "currencyCode", "totalSalesAmount", "totalSalesQuantity",
                          "promotionalRebates", "grossProfit", "fbaFee")


def _flat_settlement(t: Tables) -> DataFrame:
    return _records(t, ["settlement_report"], SETTLEMENT_FLAT_FIELDS)


def flatten_records(spark, base_dir):
    """Settlement records as text columns, one per declared field."""
    return _flat_settlement(_t(spark, base_dir)).select(
        "response_id", "record_ord", *SETTLEMENT_FLAT_FIELDS)


def require_keys(spark, base_dir):
    """Settlement records whose shop, sku and month keys are all filled."""
    flat = _flat_settlement(_t(spark, base_dir))
    return clean.require_keys(flat, ["sid", "msku", "reportDateMonth"]).select(
        "response_id", "record_ord", "sid", "msku", "reportDateMonth")


def resolve_nested_key(spark, base_dir):
    """Product-performance records with their shop resolved from nested lists."""
    recs = _records(_t(spark, base_dir), ["asin_performance"],
                    ["asin", "sid", "sids", "asins", "parent_asins"])
    return clean.resolve_nested_key(recs).select(
        "response_id", "record_ord", "asin", "sid", F.col("sid_source").alias("source"))


def constant_dimensions(spark, base_dir):
    """Advertising records with the report period of their request."""
    recs = _records(_t(spark, base_dir), AD_TOOLS, ["report_date"])
    return clean.constant_dimensions(recs).select("response_id", "record_ord", "report_date")


def enrich_scope(spark, base_dir):
    """Advertising records with the shop id taken from the user's roster."""
    t = _t(spark, base_dir)
    recs = _records(t, AD_TOOLS, ["profile_id", "sid"])
    calls = t.tool_responses.where(F.col("tool_name").isin(*AD_TOOLS))
    out = scope.enrich_scope(recs, calls, C.shops(t, roster.JSON_TOOL))
    return out.select("response_id", "record_ord", "user_key", "profile_id", "sid")


# ---------------------------------------------------------------- unscoped settlement comparison

def _settlement_sides(t: Tables) -> tuple[DataFrame, DataFrame]:
    flat = _flat_settlement(t)
    tool = flat.select("sid", "msku", F.col("reportDateMonth").alias("month"),
                       *[p[0] for p in C.SETTLEMENT_PAIRS])
    db = t.settlement_daily.select(
        F.col("sid").cast("string").alias("sid"), "msku",
        month_label(F.col("settlement_date")).alias("month"),
        *[p[1] for p in C.SETTLEMENT_PAIRS])
    return tool, db


def align_columns(spark, base_dir):
    """Settlement records and warehouse rows on one schema: text keys, exact metrics."""
    tool, db = _settlement_sides(_t(spark, base_dir))
    names = [p[0] for p in C.SETTLEMENT_PAIRS]
    t_side = tool.select(F.lit("tool").alias("side"), *SETTLEMENT_KEYS,
                         *[exact(tool, n).alias(n) for n in names])
    d_side = db.select(F.lit("db").alias("side"), *SETTLEMENT_KEYS,
                       *[exact(db, p[1]).alias(p[0]) for p in C.SETTLEMENT_PAIRS])
    return t_side.unionByName(d_side)


def sum_by_key(spark, base_dir):
    """Each side's settlement metrics summed per shop, sku and month."""
    aligned = align_columns(spark, base_dir)
    names = [p[0] for p in C.SETTLEMENT_PAIRS]
    return aligned.groupBy("side", *SETTLEMENT_KEYS).agg(
        *[F.sum(n).cast(EXACT).alias(n) for n in names], F.count(F.lit(1)).alias("rows"))


def _settlement_long(spark, base_dir) -> DataFrame:
    tool, db = _settlement_sides(_t(spark, base_dir))
    return compare.reconcile_long(tool, db, SETTLEMENT_KEYS, C.SETTLEMENT_PAIRS, C.TOLERANCE)


def reconcile_long(spark, base_dir):
    """API and warehouse settlement sums aligned per key, every metric judged."""
    return _settlement_long(spark, base_dir)


def reconcile_wide(spark, base_dir):
    """One row per settlement key with both sides, diff and verdict per metric."""
    tool, db = _settlement_sides(_t(spark, base_dir))
    return compare.reconcile_wide(tool, db, SETTLEMENT_KEYS, C.SETTLEMENT_PAIRS, C.TOLERANCE)


def reconcile_keys(spark, base_dir):
    """Settlement key sets of both sides compared."""
    tool, db = _settlement_sides(_t(spark, base_dir))
    return compare.reconcile_keys(tool, db, SETTLEMENT_KEYS)


SETTLEMENT_GRAINS = (
    compare.Grain(("sid", "msku", "month"), (C.SETTLEMENT_PAIRS[0], C.SETTLEMENT_PAIRS[3])),
    compare.Grain(("sid", "month"), (C.SETTLEMENT_PAIRS[1], C.SETTLEMENT_PAIRS[2])),
)


def reconcile_by_grain(spark, base_dir):
    """Settlement metrics each compared at its own grain, in one long table."""
    tool, db = _settlement_sides(_t(spark, base_dir))
    return compare.reconcile_by_grain(tool, db, SETTLEMENT_KEYS, SETTLEMENT_GRAINS, C.TOLERANCE)


def grand_total(spark, base_dir):
    """Whole-table settlement totals compared, as when a case has no dimensions."""
    tool, db = _settlement_sides(_t(spark, base_dir))
    return compare.grand_total(tool, db, C.SETTLEMENT_PAIRS, C.TOLERANCE)


def tolerance_verdict(spark, base_dir):
    """Every settlement key and metric judged at tolerances 0, 0.01 and 1."""
    long = _settlement_long(spark, base_dir)
    tv, dv, diff, pres = (F.col(c) for c in ("tool_value", "db_value", "diff", "presence"))
    return long.select(*SETTLEMENT_KEYS, "tool_field", "diff", *[
        tolerance_passed(pres, tv, dv, diff, tol).alias(name)
        for name, tol in (("passed_0", "0"), ("passed_001", "0.01"), ("passed_1", "1"))])


def diff_rate(spark, base_dir):
    """Relative difference and exception flag of every settlement key and metric."""
    long = _settlement_long(spark, base_dir)
    return long.select(*SETTLEMENT_KEYS, "tool_field", "diff_rate",
                       exception_flag(F.col("diff_rate"), C.EXCEPTION_THRESHOLD).alias("exception"))


def failures_first(spark, base_dir):
    """Each settlement metric's detail with failed keys first."""
    return report.failures_first(_settlement_long(spark, base_dir), SETTLEMENT_KEYS)


def ranked_report(spark, base_dir):
    """Each settlement metric's differences ranked by relative size."""
    out = report.ranked_report(_settlement_long(spark, base_dir), SETTLEMENT_KEYS)
    return out.drop("db_field")


# ---------------------------------------------------------------- responses

def envelope_records(spark, base_dir):
    """One row per record of every usable landed page."""
    return envelope.envelope_records(_t(spark, base_dir).tool_responses)


def envelope_total(spark, base_dir):
    """The declared total row count stated by each landed page."""
    return envelope.envelope_total(_t(spark, base_dir).tool_responses)


def envelope_status(spark, base_dir):
    """Every landed call classed ok, transient, error or no_answer."""
    return envelope.envelope_status(_t(spark, base_dir).tool_responses)


def response_rejects(spark, base_dir):
    """Landed calls without usable records, quarantined with the reason."""
    return envelope.response_rejects(_t(spark, base_dir).tool_responses)


def record_schema(spark, base_dir):
    """Every field the API returns per tool and month, nested ones included, with types and fill."""
    return schema.record_schema(_t(spark, base_dir).tool_responses)


def page_audit(spark, base_dir):
    """Paging summary of every request batch."""
    return landing.page_audit(_t(spark, base_dir).tool_responses)


def skipped_batches(spark, base_dir):
    """Request batches lost to a timeout, with the shops they would have carried."""
    return landing.skipped_batches(_t(spark, base_dir).tool_responses)


def paged_fetch(spark, base_dir):
    """Fetch every requested batch page by page, replaying recorded API replies."""
    t = _t(spark, base_dir)
    return fetch.replayed_fetch(t.api_requests, t.api_replies)


def fetch_landing(spark, base_dir):
    """Every record of the requested batches, fetched in resumable rounds and landed once."""
    t = _t(spark, base_dir)
    target = stable_dir(spark, "fetch", base_dir)
    fetch.fetch_stored(t.api_requests, lambda batches, pages: fetch.replayed_fetch(batches, t.api_replies, pages), target)
    fetch.publish_outcomes(spark, target)
    landing.land_responses(fetch.stored_calls(spark, target), f"{target}/landed")
    return landing.landed_records(spark, f"{target}/landed").select(
        F.col("request_id").cast("bigint"), "page_value", "record_ord", "record")


def union_batches(spark, base_dir):
    """All product-performance records of all pages, batches and users, as
    (record, field, value) rows over the union of their fields."""
    t = _t(spark, base_dir)
    recs = envelope.without_timeouts(_records(t, ["asin_performance"]), t.tool_responses)
    return landing.record_field_values(recs)


def response_landing(spark, base_dir):
    """Land the responses as a validated, restartable record table."""
    t = _t(spark, base_dir)
    target = stable_dir(spark, "landing", base_dir)
    landing.land_responses(t.tool_responses, target)
    landing.publish_tables(spark, target)
    return versions.current(spark, f"{target}/tables", "records").select(
        "response_id", "record_ord", "request_id", "user_key", "tool_name", "page_no", "attempt", "record",
        "declared_total")


# ---------------------------------------------------------------- rosters

def roster_from_text(spark, base_dir):
    """Shops parsed from the text roster replies, one per line."""
    return roster.roster_from_text(_t(spark, base_dir).roster_replies)


def normalize_roster(spark, base_dir):
    """JSON roster records on one shop schema; records without ids rejected."""
    return roster.normalize_roster(_t(spark, base_dir).roster_replies)


def dedupe_roster(spark, base_dir):
    """First occurrence of every shop across users, per roster tool."""
    return roster.discover_rosters(_t(spark, base_dir).roster_replies)


def roster_discovery(spark, base_dir):
    """Build and store the roster snapshot of every credential."""
    replies = _t(spark, base_dir).roster_replies
    return roster.store_rosters(replies, work_dir(spark, "roster"))


def request_batches(spark, base_dir):
    """Request batches per user planned from the deduplicated roster."""
    replies = _t(spark, base_dir).roster_replies
    shops = roster.dedupe_roster(replies, roster.TEXT_TOOL)
    users = replies.where(F.col("tool_name") == roster.TEXT_TOOL).select("user_key")
    return scope.request_batches(shops, users, "list", 2, "sids")


# ---------------------------------------------------------------- settlement case outputs

def _settlement_case(spark, base_dir) -> DataFrame:
    return C.run_reconcile(_t(spark, base_dir), "settlement_reconcile")


def metric_summary(spark, base_dir):
    """Per settlement metric: rows, failures, one-sided keys and a pass flag."""
    return compare.metric_summary(_settlement_case(spark, base_dir), C.SETTLEMENT_PAIRS)


def case_summary(spark, base_dir):
    """The one-row verdict of the settlement reconciliation, counting keys."""
    return compare.case_summary(_settlement_case(spark, base_dir), SETTLEMENT_KEYS)


def run_log(spark, base_dir):
    """The settlement case's run-log rows: detail rows and exceptions per metric."""
    spec = C.SETTLEMENT
    long = _settlement_case(spark, base_dir)
    return compare.run_log_rows(long, spec.pairs, spec.name, spec.tool_name, spec.table_name,
                                runner.report_files(spec), C.EXCEPTION_THRESHOLD)


def clean_profile(spark, base_dir):
    """How many settlement rows survive each stage; present metric values."""
    return profile.clean_profile(_t(spark, base_dir), work_dir(spark, "profile"))


def cast_failures(spark, base_dir):
    """Per tool and metric field: present values that are not numbers."""
    t = _t(spark, base_dir)
    fields = {
        "settlement_report": [p[0] for p in C.SETTLEMENT_PAIRS],
        **{tool: [p[0] for p in C.AD_PAIRS] for tool in AD_TOOLS},
        "asin_performance": [p[0] for p in C.ORDER_PAIRS] + [p[0] for p in C.TRAFFIC_PAIRS],
        "fba_stock_list": list(C.STOCK_QUANTITIES),
    }
    return report.cast_failures(_records(t, list(fields)), fields)


def report_labels(spark, base_dir):
    """Report-name prefix and tracker result text of every logged run."""
    return report.report_labels(_t(spark, base_dir).run_history)


def period_label(spark, base_dir):
    """The report period of every API request in the tracker's year-month form."""
    return report.period_label(_t(spark, base_dir).tool_responses)


# ---------------------------------------------------------------- scope

def listing_keys(spark, base_dir):
    """Distinct shop-and-item pairs each shop lists, by sku and by asin."""
    return scope.listing_keys(_t(spark, base_dir).listing_records)


def scope_to_listing(spark, base_dir):
    """Settlement records whose shop and sku a covered shop lists."""
    t = _t(spark, base_dir)
    recs = _records(t, ["settlement_report"], C.SETTLEMENT_FIELDS)
    kept = scope.scope_to_listing(recs, t.listing_records, C.shops(t, roster.TEXT_TOOL), "msku")
    return kept.select("response_id", "record_ord", F.col("_scope_sid").alias("sid"),
                       F.col("_scope_item").alias("item"))


def _tool_settlement_keys(t: Tables) -> DataFrame:
    flat = _flat_settlement(t)
    return clean.require_keys(flat, ["sid", "msku", "reportDateMonth"])


def scope_to_roster(spark, base_dir):
    """Warehouse settlement rows of shops the credentials may see."""
    t = _t(spark, base_dir)
    return scope.scope_to_roster(t.settlement_daily, C.sids(t, roster.TEXT_TOOL))


def scope_to_tool_keys(spark, base_dir):
    """Warehouse settlement rows whose shop and sku the API side reported."""
    t = _t(spark, base_dir)
    return scope.scope_to_tool_keys(t.settlement_daily, _tool_settlement_keys(t),
                                    ["sid", "msku"], ["sid", "msku"])


def scope_exclusions(spark, base_dir):
    """Warehouse settlement rows removed by scoping, with the reason."""
    t = _t(spark, base_dir)
    table = t.settlement_daily
    sids = C.sids(t, roster.TEXT_TOOL)
    in_roster = scope.scope_to_roster(table, sids)
    not_in_roster = scope.outside_roster(table, sids)
    no_key = scope.excluded_by_tool_keys(in_roster, _tool_settlement_keys(t),
                                         ["sid", "msku"], ["sid", "msku"])
    cols = ["sid", "msku", "settlement_date", "settlement_sales_amount"]
    return not_in_roster.select(*cols, F.lit("not_in_roster").alias("reason")).unionByName(
        no_key.select(*cols, F.lit("no_tool_key").alias("reason")))


def scope_snapshot(spark, base_dir):
    """For every roster shop: reuse the stored listing or fetch it again."""
    t = _t(spark, base_dir)
    return scope.scope_snapshot(t.listing_records, C.shops(t, roster.TEXT_TOOL))


def listing_refresh(spark, base_dir):
    """Merge listing fetches into the stored per-shop listing snapshot."""
    t = _t(spark, base_dir)
    fetched = scope.store_listings(t.listing_records, stable_dir(spark, "listing", base_dir))
    scope.incomplete_shops(fetched).write.parquet(work_dir(spark, "listing-refetch"))
    return scope.snapshot_view(fetched)


# ---------------------------------------------------------------- warehouse

def warehouse_scan(spark, base_dir):
    """Warehouse order rows for the roster's shops within the year, by named parameters."""
    t = _t(spark, base_dir)
    return warehouse.warehouse_scan(
        spark, t.order_report_daily, C.sids(t, roster.TEXT_TOOL),
        ["sid", "asin", "msku", "fnsku", "report_date", "order_units", "order_sales_amount"],
        "report_date", C.START_DATE, C.END_DATE)


def period_rollup(spark, base_dir):
    """Warehouse order metrics per shop, asin, sku, fnsku and monthly period."""
    t = _t(spark, base_dir)
    return warehouse.period_rollup(t.order_report_daily, C.sids(t, roster.TEXT_TOOL),
                                   ["sid", "asin", "msku", "fnsku"], ORDER_WAREHOUSE_METRICS,
                                   "report_date", C.START_DATE, C.END_DATE)


def monthly_rollup(spark, base_dir):
    """Warehouse settlement metrics per shop, sku and calendar month."""
    return C.settlement_rollup(_t(spark, base_dir))


def latest_row(spark, base_dir):
    """The latest day's point-in-time traffic values per shop, asin and month."""
    return warehouse.latest_row(_t(spark, base_dir).traffic_daily, ["sid", "asin"],
                                list(C.TRAFFIC_LATEST))


def latest_plus_sums(spark, base_dir):
    """Latest-day traffic values next to summed traffic per shop, asin and period."""
    return C.traffic_rollup(_t(spark, base_dir))


# ---------------------------------------------------------------- tracker

def month_key(spark, base_dir):
    """Year-month keys of tracker date cells (text dates or day serials)."""
    return tracker.month_key(_t(spark, base_dir).tracker_cells)


def normalize_case_keys(spark, base_dir):
    """Tracker case cells split into tool and table and normalised."""
    return tracker.normalize_case_keys(_t(spark, base_dir).tracker_cells)


def forward_fill(spark, base_dir):
    """Flat tracker rows with blank case and field cells filled from above."""
    return tracker.forward_fill(_t(spark, base_dir).tracker_cells)


def unpivot_periods(spark, base_dir):
    """Month-grouped tracker sheets as one slot per data row and month."""
    return tracker.unpivot_periods(_t(spark, base_dir).tracker_cells)


def tracker_slots(spark, base_dir):
    """Every tracker slot from both sheet layouts."""
    return tracker.tracker_slots(_t(spark, base_dir).tracker_cells)


def match_tracker(spark, base_dir):
    """Every run-log row matched to its tracker slot, unmatched rows kept."""
    t = _t(spark, base_dir)
    out = tracker.match_tracker(t.run_history, tracker.tracker_slots(t.tracker_cells))
    return out.select("run_id", "case_name", "tool_field", "db_field", "period", "matched",
                      "sheet_id", "row_no", "result_column")


def tracker_mapping(spark, base_dir):
    """Store the slot table and the match table of logged reports and the tracker."""
    t = _t(spark, base_dir)
    target = work_dir(spark, "tracker")
    tracker.tracker_slots(t.tracker_cells).write.parquet(f"{target}/slots")
    tracker.tracker_mapping(t.run_history, t.tracker_cells).write.parquet(f"{target}/matches")
    return spark.read.parquet(f"{target}/matches")


# ---------------------------------------------------------------- suite and sinks

def case_suite(spark, base_dir):
    """Run every reconciliation case, writing its reports; the combined run log."""
    out = runner.run_suite(_t(spark, base_dir), work_dir(spark, "suite"))
    return out.select("case_name", "tool_name", "table_name", "metric", "tool_field",
                      "db_field", "result_count", "exception_count")


def suite_summary(spark, base_dir):
    """Pass or fail verdict and key counts of every reconciliation case."""
    return runner.suite_summary(_t(spark, base_dir), work=work_dir(spark, "summary"))


def report_sink(spark, base_dir):
    """Write the settlement case's reports; read the ranked detail back."""
    out_dir = work_dir(spark, "reports")
    runner.run_case(_t(spark, base_dir), "settlement_reconcile", out_dir)
    return versions.current(spark, out_dir, "detail").select(
        "case_name", "metric", "period", "position", "sid", "msku", "month", "tool_value",
        "db_value", "diff", "diff_rate")


def normalised_sku(df: DataFrame) -> DataFrame:
    """A table cleaner: sku keys trimmed and upper-cased, so 'ab-1 ' meets 'AB-1'."""
    return df.withColumn("msku", F.upper(strip(F.col("msku"))))


def custom_cleaner(spark, base_dir):
    """The settlement case with a registered cleaner applied to both sides."""
    spec = C.SETTLEMENT
    clean.register_cleaner(spec.tool_name, spec.table_name, normalised_sku)
    try:
        return C.reconcile_case(C.build_settlement(_t(spark, base_dir)))
    finally:
        clean.unregister_cleaner(spec.tool_name, spec.table_name)
