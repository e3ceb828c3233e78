"""The reconciliation cases: what each side reads, how it is cleaned and scoped.

A case compares one API tool with one warehouse table.  ``build_case`` returns
both prepared sides; ``reconcile_case`` aligns and judges them.  Every step is a
lazy DataFrame operation, so Catalyst prunes the decoded JSON to the fields a
case names and pushes the warehouse filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinbook.functions.text import strip
from twinbook.operators import clean, compare, scope, warehouse
from twinbook.sources import envelope, roster
from twinbook.sources.tables import Tables

# The reporting window of the shipped cases and its tracker label.
START_DATE, END_DATE = "2026-01-01", "2026-12-31"
PERIOD = "2026年1月-2026年12月"
TOLERANCE = 0.01
EXCEPTION_THRESHOLD = 0.001

SETTLEMENT_PAIRS = (
    ("totalSalesAmount", "settlement_sales_amount"),
    ("totalSalesQuantity", "settlement_units"),
    ("promotionalRebates", "settlement_promotion_discount"),
    ("grossProfit", "settlement_gross_profit"),
)
AD_PAIRS = (
    ("spends", "cost"), ("sales", "sales"), ("impressions", "impressions"),
    ("clicks", "clicks"), ("orders", "orders"), ("direct_orders", "same_orders"),
    ("direct_sales", "same_sales"), ("ad_units", "units"), ("direct_units", "same_units"),
)
ORDER_PAIRS = (
    ("volume", "order_units"), ("amount", "order_sales_amount"),
    ("promotion_discount", "order_promotion_discount"),
    ("net_amount", "order_net_sales_amount"), ("order_items", "order_count"),
    ("b2b_volume", "b2b_units"), ("b2b_amount", "b2b_sales_amount"),
    ("gross_profit", "order_gross_profit"), ("return_count", "return_count"),
    ("impressions", "ad_impressions"), ("clicks", "ad_clicks"), ("spend", "ad_cost"),
    ("ad_sales_amount", "ad_sales_amount"), ("ad_order_quantity", "ad_order_count"),
    ("ads_sp_cost", "sp_ad_cost"), ("shared_ads_sb_cost", "sb_ad_cost"),
    ("shared_ads_sbv_cost", "sbv_ad_cost"), ("ads_sd_cost", "sd_ad_cost"),
    ("ads_sp_sales", "sp_ad_sales_amount"), ("shared_ads_sb_sales", "sb_ad_sales_amount"),
    ("shared_ads_sbv_sales", "sbv_ad_sales_amount"), ("ads_sd_sales", "sd_ad_sales_amount"),
)
TRAFFIC_LATEST = ("cate_rank", "avg_star", "reviews_count")
TRAFFIC_PAIRS = (
    ("cate_rank", "cate_rank"), ("avg_star", "avg_star"), ("reviews_count", "reviews_count"),
    ("sessions_total", "sessions_total"), ("sessions", "sessions_browser"),
    ("sessions_mobile", "sessions_mobile"), ("page_views_total", "page_views_total"),
    ("page_views", "page_views_browser"), ("page_views_mobile", "page_views_mobile"),
)
STOCK_QUANTITIES = (
    "total_fulfillable_quantity", "afn_fulfillable_quantity", "afn_reserved_quantity",
    "reserved_fc_transfers", "reserved_fc_processing", "reserved_customerorders",
    "afn_unsellable_quantity", "afn_researching_quantity", "afn_inbound_working_quantity",
    "afn_inbound_shipped_quantity", "real_transit_quantity", "afn_inbound_receiving_quantity",
)
INVENTORY_PAIRS = tuple(
    (q, "afn_erp_real_shipped_quantity" if q == "real_transit_quantity" else q)
    for q in STOCK_QUANTITIES)

CALL_COLUMNS = ("response_id", "request_id", "user_key", "tool_name", "page_no",
                "attempt", "arguments", "shop_values")


@dataclass(frozen=True)
class CaseSpec:
    """One reconciliation case: a tool compared with a warehouse table."""
    name: str
    tool_name: str
    table: str
    keys: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    tolerance: float = TOLERANCE
    period: str = PERIOD

    @property
    def table_name(self) -> str:
        return f"wh.{self.table}"


@dataclass
class CaseSides:
    """Both prepared sides of a case, plus what scoping set aside."""
    spec: CaseSpec
    tool: DataFrame
    db: DataFrame
    db_excluded: DataFrame | None = None
    raw_records: DataFrame | None = None
    extras: dict = field(default_factory=dict)
    scope_keys: tuple[str, ...] | None = None
    grains: tuple[compare.Grain, ...] = ()


def calls_of(t: Tables, tool_name: str) -> DataFrame:
    return t.tool_responses.where(F.col("tool_name") == tool_name)


def tool_records(t: Tables, tool_name: str, fields, drop_timeouts: bool = True,
                 every_field: bool = False) -> DataFrame:
    """Decoded records of one tool with the named fields as text columns.

    With ``every_field`` the map ``fields`` of all field texts stays beside them.
    """
    decoded = t.decoded_calls(tool_name)
    calls = decoded if decoded is not None else calls_of(t, tool_name)
    if drop_timeouts:
        calls = envelope.without_timeouts(calls, t.tool_responses)
    decoded = calls if decoded is not None else envelope.decode(calls)
    return envelope.record_fields(envelope.explode_records(decoded, CALL_COLUMNS), fields, every_field)


def shops(t: Tables, tool_name: str) -> DataFrame:
    """The deduplicated roster of one roster tool."""
    return t.derived(("shops", tool_name),
                     lambda: roster.dedupe_roster(t.roster_replies, tool_name))


def sids(t: Tables, tool_name: str) -> DataFrame:
    """Distinct non-null shop ids of one roster."""
    return t.derived(("sids", tool_name), lambda: shops(t, tool_name).where(
        F.col("sid").isNotNull()).select("sid").distinct())


# ---------------------------------------------------------------- settlement

SETTLEMENT = CaseSpec("settlement_report vs wh.settlement_daily", "settlement_report",
                      "settlement_daily", ("sid", "msku", "month"), SETTLEMENT_PAIRS)
SETTLEMENT_FIELDS = ("sid", "store_id", "sids", "msku", "seller_sku", "sellerSku",
                     "local_sku", "localSku", "asin", "reportDateMonth") + tuple(
    p[0] for p in SETTLEMENT_PAIRS)


def settlement_tool(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(records after scoping and cleaning, raw records) of the settlement tool."""
    recs = tool_records(t, "settlement_report", SETTLEMENT_FIELDS)
    scoped = scope.scope_to_listing(recs, t.listing_records, shops(t, roster.TEXT_TOOL), "msku")
    cleaned = clean.require_keys(scoped, ["sid", "msku", "reportDateMonth"])
    return cleaned, recs


def settlement_rollup(t: Tables) -> DataFrame:
    return warehouse.monthly_rollup(
        t.settlement_daily, sids(t, roster.TEXT_TOOL), ["sid", "msku"],
        [p[1] for p in SETTLEMENT_PAIRS], "settlement_date", START_DATE, END_DATE)


def build_settlement(t: Tables) -> CaseSides:
    cleaned, raw = settlement_tool(t)
    tool = cleaned.select("sid", "msku", F.col("reportDateMonth").alias("month"),
                          *[p[0] for p in SETTLEMENT_PAIRS])
    rolled = settlement_rollup(t).withColumnRenamed("settlement_date", "month")
    return CaseSides(SETTLEMENT, tool, rolled, None, raw, {"cleaned": cleaned},
                     scope_keys=("sid", "msku"))


# ---------------------------------------------------------------- advertising

def _ad_spec(kind: str) -> CaseSpec:
    return CaseSpec(f"ad_{kind}_report vs wh.ad_report_daily", f"ad_{kind}_report",
                    "ad_report_daily", ("sid", "report_date"), AD_PAIRS)


AD_KEYWORD = _ad_spec("keyword")
AD_TARGET = _ad_spec("target")
AD_SEARCH_TERM = _ad_spec("search_term")
AD_FIELDS = ("sid", "profile_id", "campaign_id", "ad_group_id", "keyword_id", "target_id",
             "query", "sponsored_type", "report_date") + tuple(p[0] for p in AD_PAIRS)


def ad_tool(t: Tables, tool_name: str) -> tuple[DataFrame, DataFrame]:
    recs = tool_records(t, tool_name, AD_FIELDS)
    enriched = scope.enrich_scope(recs, calls_of(t, tool_name), shops(t, roster.JSON_TOOL))
    kept = clean.drop_total_rows(clean.filter_category(enriched))
    dated = clean.constant_dimensions(kept)
    if tool_name == AD_SEARCH_TERM.tool_name:
        dated = clean.fallback_column(dated)
    return dated, recs


def build_ads(t: Tables, spec: CaseSpec, entities: tuple[str, ...] = ()) -> CaseSides:
    """Both sides of an advertising case, with the ids of ``entities`` (campaigns and below) as further keys."""
    kind = spec.tool_name[len("ad_"):-len("_report")]
    cleaned, raw = ad_tool(t, spec.tool_name)
    tool = cleaned.select("sid", "report_date", *entities, *[p[0] for p in AD_PAIRS])
    rolled = warehouse.period_rollup(
        t.ad_report_daily.where(F.col("report_kind") == kind), sids(t, roster.JSON_TOOL),
        ["sid", *entities], [p[1] for p in AD_PAIRS], "report_date", START_DATE, END_DATE)
    return CaseSides(spec, tool, rolled, None, raw, {"cleaned": cleaned}, scope_keys=("sid",))


# ---------------------------------------------------------------- product performance

ORDERS = CaseSpec("asin_performance vs wh.order_report_daily", "asin_performance",
                  "order_report_daily", ("sid", "asin", "report_date"), ORDER_PAIRS)
TRAFFIC = CaseSpec("asin_performance vs wh.traffic_daily", "asin_performance",
                   "traffic_daily", ("sid", "asin", "report_date"), TRAFFIC_PAIRS)
PERFORMANCE_FIELDS = ("sid", "store_id", "sids", "asins", "parent_asins", "asin",
                      "amz_product_id", "parent_asin", "report_date")


def performance_tool(t: Tables, metric_fields, every_field: bool = False) -> tuple[DataFrame, DataFrame]:
    """Product-performance records: shop filled from a one-shop call, scoped to the
    asin listing, asin required, shop resolved from nested lists, period added."""
    recs = tool_records(t, "asin_performance", PERFORMANCE_FIELDS + tuple(metric_fields), every_field=every_field)
    filled = scope.fill_single_shop(recs, calls_of(t, "asin_performance"),
                                    shops(t, roster.TEXT_TOOL))
    scoped = scope.scope_to_listing(filled, t.listing_records, shops(t, roster.TEXT_TOOL), "asin")
    cleaned = clean.require_keys(scoped, ["asin"])
    resolved = clean.resolve_nested_key(cleaned)
    return clean.constant_dimensions(resolved), recs


def _asin_filled(df: DataFrame) -> DataFrame:
    a = strip(F.col("asin"))
    return df.where(a.isNotNull() & ~a.isin("", "-"))


def build_orders(t: Tables) -> CaseSides:
    cleaned, raw = performance_tool(t, [p[0] for p in ORDER_PAIRS])
    tool = cleaned.select("sid", "asin", "report_date", *[p[0] for p in ORDER_PAIRS])
    rolled = _asin_filled(warehouse.period_rollup(
        t.order_report_daily, sids(t, roster.TEXT_TOOL), ["sid", "asin", "msku", "fnsku"],
        [p[1] for p in ORDER_PAIRS], "report_date", START_DATE, END_DATE))
    return CaseSides(ORDERS, tool, rolled, None, raw, {"cleaned": cleaned},
                     scope_keys=("sid", "asin"))


def traffic_rollup(t: Tables) -> DataFrame:
    summed = [p[1] for p in TRAFFIC_PAIRS if p[1] not in TRAFFIC_LATEST]
    return warehouse.latest_plus_sums(
        t.traffic_daily, sids(t, roster.TEXT_TOOL), ["sid", "asin"], TRAFFIC_LATEST, summed,
        "report_date", START_DATE, END_DATE)


def build_traffic(t: Tables) -> CaseSides:
    cleaned, raw = performance_tool(t, [p[0] for p in TRAFFIC_PAIRS])
    tool = cleaned.select("sid", "asin", "report_date", *[p[0] for p in TRAFFIC_PAIRS])
    rolled = _asin_filled(traffic_rollup(t))
    return CaseSides(TRAFFIC, tool, rolled, None, raw, {"cleaned": cleaned},
                     scope_keys=("sid", "asin"))


# ---------------------------------------------------------------- inventory

INVENTORY = CaseSpec("fba_stock_list vs wh.fba_stock", "fba_stock_list", "fba_stock",
                     ("sid", "msku", "fnsku"), INVENTORY_PAIRS)


def build_inventory(t: Tables) -> CaseSides:
    recs = tool_records(t, "fba_stock_list", ("sid", "seller_sku", "fnsku") + STOCK_QUANTITIES)
    tool = recs.select("sid", F.col("seller_sku").alias("msku"), "fnsku", *STOCK_QUANTITIES)
    db = scope.scope_to_roster(t.fba_stock, sids(t, roster.TEXT_TOOL))
    return CaseSides(INVENTORY, tool, db, None, recs, {"cleaned": recs})


# ---------------------------------------------------------------- registry

CASES: dict[str, tuple[CaseSpec, Callable[[Tables], CaseSides]]] = {
    "settlement_reconcile": (SETTLEMENT, build_settlement),
    "ad_keyword_reconcile": (AD_KEYWORD, lambda t: build_ads(t, AD_KEYWORD)),
    "ad_target_reconcile": (AD_TARGET, lambda t: build_ads(t, AD_TARGET)),
    "ad_search_term_reconcile": (AD_SEARCH_TERM, lambda t: build_ads(t, AD_SEARCH_TERM)),
    "order_reconcile": (ORDERS, build_orders),
    "traffic_reconcile": (TRAFFIC, build_traffic),
    "inventory_reconcile": (INVENTORY, build_inventory),
}


def reconcile_case(sides: CaseSides, cleaner_default=None) -> DataFrame:
    """The long comparison table of a prepared case."""
    spec = sides.spec
    tool, db = clean.apply_cleaner(sides.tool, sides.db, spec.tool_name, spec.table_name,
                                   cleaner_default)
    if sides.grains:
        return compare.reconcile_by_grain(tool, db, list(spec.keys), sides.grains, spec.tolerance,
                                          sides.scope_keys)
    return compare.reconcile_long(tool, db, list(spec.keys), list(spec.pairs), spec.tolerance,
                                  scope_keys=sides.scope_keys)


def summary(long: DataFrame, sides: CaseSides) -> DataFrame:
    """The one-row verdict of a case: over its keys, or over key-metric pairs if it has several grains."""
    return compare.case_summary(long, None if len(sides.grains) > 1 else list(sides.spec.keys))


def scoped_db(sides: CaseSides) -> DataFrame:
    """The db side after tool-key scoping, as rows of the warehouse rollup."""
    if not sides.scope_keys:
        return sides.db
    keys = list(sides.scope_keys)
    return scope.scope_to_tool_keys(sides.db, sides.tool, keys, keys)


def excluded_db(sides: CaseSides) -> DataFrame | None:
    """Db-side sums per compared key that tool-key scoping removed."""
    if not sides.scope_keys:
        return None
    spec = sides.spec
    return compare.out_of_scope(sides.tool, sides.db, list(spec.keys), list(spec.pairs),
                                list(sides.scope_keys))


def outside_roster(t: Tables, spec: CaseSpec) -> DataFrame | None:
    """Settlement rows of the warehouse whose shop no credential may see."""
    if spec is not SETTLEMENT:
        return None
    return scope.outside_roster(t.settlement_daily, sids(t, roster.TEXT_TOOL))


def run_reconcile(t: Tables, case: str) -> DataFrame:
    _, build = CASES[case]
    return reconcile_case(build(t))
