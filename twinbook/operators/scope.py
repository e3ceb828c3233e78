"""Scoping: which shops and items each side may contain.

All scoping is expressed as joins -- left-semi joins to keep rows whose key is
in scope, left-anti joins to expose what was excluded -- so Spark chooses the
physical strategy (broadcast for small key sets, sort-merge otherwise, with AQE
splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from twinbook.functions.text import blank, strip
from twinbook.sources import roster as R

# Listing line fields naming the item, per key field, in order of preference.
LISTING_ITEM_FIELDS = {
    "msku": ("msku", "seller_sku", "local_sku"),
    "asin": ("asin", "amz_product_id"),
}
# Record fields naming the item when a record is matched to a listing.
RECORD_ITEM_FIELDS = {
    "msku": ("msku", "seller_sku", "sellerSku", "local_sku", "localSku"),
    "asin": ("asin", "amz_product_id"),
}
# Record fields naming the shop, before the one-element ``sids`` list.
RECORD_SID_FIELDS = ("sid", "store_id")


def _first_filled(cols: list[Column]) -> Column:
    return F.coalesce(*[F.when(c != "", c) for c in cols])


# ---------------------------------------------------------------- listings

def listing_items(lines: DataFrame, key_field: str) -> DataFrame:
    """Listing lines with the shop (``sid``) and trimmed ``item`` of one key field."""
    sid = F.coalesce("sid", "store_id", "requested_sid").cast("string")
    item = strip(_first_filled([F.col(c) for c in LISTING_ITEM_FIELDS[key_field]]))
    return lines.withColumns({"_sid": sid, "_item": item}).where(
        F.col("_item").isNotNull() & ~F.col("_item").isin("", "-"))


def listing_keys(lines: DataFrame, key_fields=("msku", "asin")) -> DataFrame:
    """Distinct (key_field, sid, item) pairs each shop lists."""
    out = None
    for kf in key_fields:
        part = listing_items(lines, kf).select(
            F.lit(kf).alias("key_field"), F.col("_sid").alias("sid"), F.col("_item").alias("item"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def record_scope_keys(records: DataFrame, key_field: str) -> DataFrame:
    """Add ``_scope_sid`` and ``_scope_item`` (trimmed) to decoded record fields.

    Expects the record's text fields ``sid``, ``store_id``, ``sids`` and the
    item fields of ``key_field`` as columns.
    """
    sids = F.from_json(F.col("sids"), "array<string>")
    single = F.when(F.size(sids) == 1, F.try_element_at(sids, F.lit(1)))
    sid = strip(_first_filled([F.col(c) for c in RECORD_SID_FIELDS] + [single]))
    item = strip(_first_filled([F.col(c) for c in RECORD_ITEM_FIELDS[key_field]]))
    return records.withColumns({"_scope_sid": sid, "_scope_item": item})


def scope_to_listing(records: DataFrame, lines: DataFrame, shops: DataFrame,
                     key_field: str) -> DataFrame:
    """Keep records whose (sid, item) is listed by a shop the call covered.

    ``records`` carry their call's ``user_key`` and ``shop_values`` and the
    fields used by ``record_scope_keys``.  A call covers the shops it names, or
    all of its user's roster shops when it names none.  One left join against
    the (small, distinct) roster pairs flags the second case, so the records
    flow through a single branch.  Records with no sid
    or a blank or '-' item are dropped.  Adds ``_scope_sid`` and ``_scope_item``.
    """
    keyed = record_scope_keys(records, key_field).where(
        F.col("_scope_sid").isNotNull() & F.col("_scope_item").isNotNull()
        & ~F.col("_scope_item").isin("", "-"))
    listed = listing_keys(lines, [key_field]).select(
        F.col("sid").alias("_scope_sid"), F.col("item").alias("_scope_item"))
    in_listing = keyed.join(listed, ["_scope_sid", "_scope_item"], "left_semi")
    roster_shops = shops.where(F.col("sid").isNotNull()).select(
        "user_key", F.col("sid").alias("_scope_sid")).distinct().withColumn(
        "_user_shop", F.lit(True))
    flagged = in_listing.join(roster_shops, ["user_key", "_scope_sid"], "left")
    named = F.size("shop_values") > 0
    covered = F.when(named, F.array_contains("shop_values", F.col("_scope_sid"))).otherwise(
        F.coalesce(F.col("_user_shop"), F.lit(False)))
    return flagged.where(covered).drop("_user_shop")


# ---------------------------------------------------------------- enrichment

def single_shop_of_call(calls: DataFrame, shops: DataFrame) -> DataFrame:
    """(response_id, shop sid) for calls naming exactly one of the user's shops."""
    named = calls.select("response_id", "user_key", F.explode("shop_values").alias("sid"))
    known = named.join(shops.select("user_key", "sid"), ["user_key", "sid"], "left_semi")
    return known.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("sid").alias("_single_sid")).where(
        F.col("_n") == 1).select("response_id", "_single_sid")


def enrich_scope(records: DataFrame, calls: DataFrame, shops: DataFrame,
                 by_profile: bool = True) -> DataFrame:
    """Fill a record's shop id (and advertising profile) from its user's roster.

    With ``by_profile`` the record's ``profile_id`` is looked up among the user's
    shops; otherwise the record's ``sid``.  When that finds nothing and the call
    names exactly one of the user's shops, that shop is used.  Values are filled
    only where null or ''; existing values are never overwritten.
    """
    shops = shops.select("user_key", "sid", "profile_id", "user_ord", "ord")
    single = single_shop_of_call(calls, shops).join(
        shops.select(F.col("sid").alias("_single_sid"),
                     F.col("profile_id").alias("_single_profile"), "user_key"),
        "_single_sid")
    out = records.join(single.drop("user_key"), "response_id", "left")
    if by_profile:
        lookup_key = "profile_id"
        by_key = shops.where(F.col("profile_id").isNotNull()).groupBy(
            "user_key", "profile_id").agg(F.min_by("sid", F.struct("user_ord", "ord")).alias("_found_sid"))
        by_key = by_key.withColumn("_found_profile", F.col("profile_id"))
    else:
        lookup_key = "sid"
        by_key = shops.where(F.col("sid").isNotNull()).groupBy("user_key", "sid").agg(
            F.min_by("profile_id", F.struct("user_ord", "ord")).alias("_found_profile"))
        by_key = by_key.withColumn("_found_sid", F.col("sid"))
    by_key = by_key.withColumnRenamed(lookup_key, "_lookup")
    out = out.withColumn("_lookup", F.col(lookup_key)).join(
        by_key, ["user_key", "_lookup"], "left")
    found = F.col("_found_sid").isNotNull() | F.col("_found_profile").isNotNull()
    shop_sid = F.when(found, F.col("_found_sid")).otherwise(F.col("_single_sid"))
    shop_profile = F.when(found, F.col("_found_profile")).otherwise(F.col("_single_profile"))
    has_shop = found | F.col("_single_sid").isNotNull()

    def fill(c: str, v: Column) -> Column:
        return F.when(has_shop & (F.col(c).isNull() | (F.col(c) == "")), v).otherwise(F.col(c))

    return out.withColumns({"profile_id": fill("profile_id", shop_profile),
                            "sid": fill("sid", shop_sid)}).drop(
        "_lookup", "_found_sid", "_found_profile", "_single_sid", "_single_profile")


def fill_single_shop(records: DataFrame, calls: DataFrame, shops: DataFrame) -> DataFrame:
    """Fill an empty record ``sid`` when the call names exactly one of the user's shops."""
    single = single_shop_of_call(calls, shops.select("user_key", "sid"))
    out = records.join(single, "response_id", "left")
    empty = F.col("sid").isNull() | (F.col("sid") == "")
    return out.withColumn("sid", F.when(empty & F.col("_single_sid").isNotNull(),
                                        F.col("_single_sid")).otherwise(F.col("sid"))).drop(
        "_single_sid")


# ---------------------------------------------------------------- warehouse scope

def roster_keys(table: DataFrame, sids: DataFrame, column: str = "sid") -> DataFrame:
    """The roster's shop ids as ``_roster_sid``, in the type of the table's own shop column.

    The small side is converted, so the table's column stays bare: a table
    partitioned by shop then reads only roster shops.  In a numeric column only
    ids written as plain whole numbers can match; '07' is not 7.
    """
    kind = table.schema[column].dataType
    if isinstance(kind, StringType):
        return sids.select(F.col("sid").alias("_roster_sid"))
    return sids.where(F.col("sid").rlike("^(0|-?[1-9][0-9]*)$")).select(
        F.col("sid").try_cast(kind).alias("_roster_sid"))


def scope_to_roster(table: DataFrame, sids: DataFrame, column: str = "sid") -> DataFrame:
    """Keep warehouse rows whose shop id, as decimal text, is a roster sid."""
    return table.join(roster_keys(table, sids, column), F.col(column) == F.col("_roster_sid"), "left_semi")


def outside_roster(table: DataFrame, sids: DataFrame, column: str = "sid") -> DataFrame:
    """The warehouse rows that ``scope_to_roster`` removes."""
    return table.join(roster_keys(table, sids, column), F.col(column) == F.col("_roster_sid"), "left_anti")


def tool_keys(tool: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct trimmed key tuples of the tool side, named ``_k0, _k1, ...``."""
    return tool.select(*[strip(F.col(c).cast("string")).alias(f"_k{i}")
                         for i, c in enumerate(cols)]).distinct()


def _key_condition(db_cols: list[str]) -> list[Column]:
    return [strip(F.col(c).cast("string")) for c in db_cols]


def scope_to_tool_keys(db: DataFrame, tool: DataFrame, tool_cols: list[str],
                       db_cols: list[str]) -> DataFrame:
    """Keep db rows whose trimmed key occurs on the tool side; blank keys never match."""
    keys = tool_keys(tool, tool_cols)
    for i in range(len(tool_cols)):
        keys = keys.where(F.col(f"_k{i}") != "")
    marked = db.withColumns({f"_d{i}": c for i, c in enumerate(_key_condition(db_cols))})
    cond = [F.col(f"_d{i}") == F.col(f"_k{i}") for i in range(len(db_cols))]
    kept = marked.join(keys, cond, "left_semi")
    return kept.drop(*[f"_d{i}" for i in range(len(db_cols))])


def excluded_by_tool_keys(db: DataFrame, tool: DataFrame, tool_cols: list[str],
                          db_cols: list[str]) -> DataFrame:
    """The db rows ``scope_to_tool_keys`` drops."""
    keys = tool_keys(tool, tool_cols)
    for i in range(len(tool_cols)):
        keys = keys.where(F.col(f"_k{i}") != "")
    marked = db.withColumns({f"_d{i}": c for i, c in enumerate(_key_condition(db_cols))})
    cond = [F.col(f"_d{i}") == F.col(f"_k{i}") for i in range(len(db_cols))]
    return marked.join(keys, cond, "left_anti").drop(*[f"_d{i}" for i in range(len(db_cols))])


# ---------------------------------------------------------------- listing snapshots

def latest_fetch_per_shop(lines: DataFrame) -> DataFrame:
    """Per requested shop: its latest fetch (fetched_at, then fetch_id), line count
    and declared total."""
    fetches = lines.groupBy("fetch_id", "requested_sid").agg(
        F.count(F.lit(1)).alias("rows"), F.max("declared_total").alias("declared_total"),
        F.max("fetched_at").alias("fetched_at"))
    latest = fetches.groupBy("requested_sid").agg(F.max_by(
        F.struct("fetch_id", "rows", "declared_total", "fetched_at"),
        F.struct("fetched_at", "fetch_id")).alias("f"))
    return latest.select(F.col("requested_sid").cast("string").alias("sid"), "f.*")


def scope_snapshot(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """For every roster shop: reuse its stored listing, or fetch it again (stale)."""
    sids = shops.where(F.col("sid").isNotNull()).select("sid").distinct()
    latest = latest_fetch_per_shop(lines)
    out = sids.join(latest, "sid", "left")
    return out.select(
        "sid", "fetch_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("declared_total").cast("int").alias("declared_total"),
        (F.col("fetch_id").isNull() | (F.col("rows") < F.col("declared_total"))).alias("stale"))


def fetched_items(lines: DataFrame) -> DataFrame:
    """What each listing fetch says: one row for the fetch itself (no item), one for each pair it lists."""
    fetch = ["requested_sid", "fetch_id"]
    own = lines.groupBy(*fetch).agg(
        F.max("fetched_at").alias("fetched_at"),
        (F.count(F.lit(1)) >= F.max("declared_total")).alias("complete"))
    pairs = None
    for field in LISTING_ITEM_FIELDS:
        part = listing_items(lines, field).select(
            *fetch, F.col("_sid").alias("sid"), F.lit(field).alias("key_field"), F.col("_item").alias("item"))
        pairs = part if pairs is None else pairs.unionByName(part)
    return own.join(pairs.distinct(), fetch).unionByName(own, allowMissingColumns=True)


def latest_listings(fetched: DataFrame) -> DataFrame:
    """The rows of each requested shop's latest fetch, whatever it lists."""
    latest = fetched.groupBy("requested_sid").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("_latest")).select("requested_sid", "_latest.*")
    return fetched.join(latest, ["requested_sid", "fetched_at", "fetch_id"], "left_semi")


def snapshot_view(fetched: DataFrame) -> DataFrame:
    """One row per pair that a latest fetch lists, with the latest such fetch and whether it is complete."""
    return latest_listings(fetched).where(F.col("item").isNotNull()).groupBy("sid", "key_field", "item").agg(
        F.max(F.struct("fetched_at", "fetch_id", "complete")).alias("_from")).select(
        "sid", "key_field", "item", "_from.fetch_id", "_from.complete")


def incomplete_shops(fetched: DataFrame) -> DataFrame:
    """Requested shops whose latest fetch holds fewer lines than declared: refetch them."""
    return latest_listings(fetched).where("item is null and not complete").select("requested_sid", "fetch_id")


def store_listings(lines: DataFrame, path: str) -> DataFrame:
    """Add the fetches that are not under ``path`` yet; return all stored ones.

    Fetches are only ever added, and the snapshot is read from them, so the order
    in which they arrive and repeated runs make no difference.
    """
    spark = lines.sparkSession
    try:
        stored = spark.read.parquet(path).select("requested_sid", "fetch_id").distinct()
        lines = lines.join(stored, ["requested_sid", "fetch_id"], "left_anti")
    except AnalysisException:                                 # nothing is stored yet
        pass
    fetched_items(lines).write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- request planning

def request_batches(shops: DataFrame, users: DataFrame, mode: str = "list",
                    batch_size: int = 2, argument: str = "sids") -> DataFrame:
    """Request batches per user from the deduplicated roster.

    'none' gives one request per user with no shops, 'single' one per shop and
    'list' ordered chunks of ``batch_size`` shops.
    """
    if mode not in ("none", "single", "list"):
        raise ValueError(f"unknown batch mode: {mode}")
    if mode == "list" and batch_size <= 0:
        raise ValueError("batch_size must be greater than 0")
    empty = F.array().cast("array<string>")
    if mode == "none":
        out = users.select("user_key").distinct().select(
            "user_key", F.lit(0).alias("batch_no"), empty.alias("shop_values"))
    else:
        size = 1 if mode == "single" else batch_size
        ranked = shops.where(F.col("sid").isNotNull()).withColumn(
            "_rn", F.row_number().over(Window.partitionBy("user_key").orderBy("ord", "sid")))
        out = ranked.groupBy("user_key", F.floor((F.col("_rn") - 1) / size).cast("int").alias(
            "batch_no")).agg(F.array_sort(F.collect_list(F.struct("_rn", "sid"))).alias("_s"))
        out = out.select("user_key", "batch_no", F.col("_s.sid").alias("shop_values"))
    joined = F.array_join("shop_values", ",") if argument == "sids" else F.lit(None).cast("string")
    if mode == "none":
        joined = F.lit(None).cast("string") if argument != "sids" else F.when(
            F.size("shop_values") > 0, F.array_join("shop_values", ","))
    return out.withColumn("shop_argument", joined)
