"""Shop rosters: which shops each credential ("user") may see.

Two roster tools answer differently: ``shop_list`` replies with text lines such
as ``- sid: 7, 店铺名: Shop-A, 国家: 加拿大(CA)`` and ``ad_shop_list`` with JSON
records whose field names vary.  Both become one shop table; a shop seen under
several users belongs to the first user in credential order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinbook.functions.text import line_split, strip
from twinbook.sources import envelope

TEXT_TOOL = "shop_list"
JSON_TOOL = "ad_shop_list"

# Field aliases of JSON roster records, in order of preference.
SID_ALIASES = ("sid", "s_id", "id", "store_id")
PROFILE_ALIASES = ("profile_id", "profileId")
NAME_ALIASES = ("name", "shop_name", "alias", "store_name")
COUNTRY_ALIASES = ("country", "country_code", "region")

# A line names a shop when it has "sid: <digits>" (either colon width, any case).
_SID = r"(?iU)\bsid\s*[:：]\s*([0-9]+)"
# A standalone two-capital-letter country code.
_COUNTRY = r"(?U)\b[A-Z]{2}\b"
# Labels marking the name part and the country part of a text line.
_NAME_LABELS = ("店铺名", "shop_name")
_COUNTRY_LABELS = ("国家", "country")


def _strip_part(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t-]+|[ \t-]+$", "")


def _after_label(c: Column) -> Column:
    # The text after the last ':' if any, else after the last '：', else '?'.
    after = c
    for sep in ("?", "：", ":"):
        after = F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, -1)).otherwise(after)
    return strip(after)


def _is_json_object(body: Column) -> Column:
    v = F.try_parse_json(body)
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def roster_from_text(replies: DataFrame) -> DataFrame:
    """One shop per text line of ``shop_list`` replies: sid, name, country code."""
    text = replies.where((F.col("tool_name") == TEXT_TOOL) & ~F.coalesce(
        _is_json_object(F.col("body")), F.lit(False)))
    lines = text.select("reply_id", "user_key", "user_ord",
                        F.posexplode(line_split(F.col("body"))).alias("line_ord", "line"))
    lines = lines.withColumn("sid", F.regexp_extract("line", _SID, 1)).where(F.col("sid") != "")
    parts = F.filter(F.transform(F.split(F.col("line"), "[,，]"), _strip_part),
                     lambda p: p != "")
    lines = lines.withColumn("_parts", parts)
    named = F.filter("_parts", lambda p: (
        F.contains(p, F.lit(_NAME_LABELS[0])) | F.contains(F.lower(p), F.lit(_NAME_LABELS[1]))
        | F.lower(p).startswith("name")))
    name_part = F.coalesce(F.try_element_at(named, F.lit(1)),
                           F.try_element_at(F.col("_parts"), F.lit(2)))
    labelled = F.filter("_parts", lambda p: (
        F.contains(p, F.lit(_COUNTRY_LABELS[0])) | F.contains(F.lower(p), F.lit(_COUNTRY_LABELS[1])))
        & (F.size(F.regexp_extract_all(p, F.lit(_COUNTRY), F.lit(0))) > 0))
    in_label = F.try_element_at(
        F.regexp_extract_all(F.try_element_at(labelled, F.lit(1)), F.lit(_COUNTRY), F.lit(0)),
        F.lit(-1))
    in_line = F.try_element_at(
        F.regexp_extract_all(F.col("line"), F.lit(_COUNTRY), F.lit(0)), F.lit(-1))
    return lines.select(
        "reply_id", "user_key", "user_ord", F.col("line_ord").cast("int").alias("line_ord"),
        "sid", _after_label(name_part).alias("name"),
        F.coalesce(in_label, in_line).alias("country"))


def _first_present(aliases: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.when(F.col(a) != "", F.col(a)) for a in aliases])


def roster_replies_decoded(replies: DataFrame) -> DataFrame:
    """Roster replies as landed calls, classified like any API answer."""
    as_calls = replies.select(
        F.col("reply_id").alias("response_id"), F.col("reply_id").cast("string").alias("request_id"),
        "user_key", "user_ord", "tool_name", "fetched_at", F.lit("ok").alias("status"),
        F.col("body").alias("payload"), F.lit(1).alias("page_no"), F.lit(1).alias("attempt"))
    return envelope.decode(as_calls)


def normalize_roster(replies: DataFrame) -> DataFrame:
    """JSON roster records mapped onto one shop schema; keyless records rejected."""
    decoded = roster_replies_decoded(replies.where(F.col("tool_name") == JSON_TOOL))
    records = envelope.explode_records(decoded, ["response_id", "user_key", "user_ord"])
    fields = SID_ALIASES + PROFILE_ALIASES + NAME_ALIASES + COUNTRY_ALIASES
    records = envelope.record_fields(records, fields)
    sid = _first_present(SID_ALIASES)
    profile = _first_present(PROFILE_ALIASES)
    return records.select(
        F.col("response_id").alias("reply_id"), "user_key", "user_ord", "record_ord",
        sid.alias("sid"), profile.alias("profile_id"),
        _first_present(NAME_ALIASES).alias("name"),
        _first_present(COUNTRY_ALIASES).alias("country"),
        (sid.isNull() & profile.isNull()).alias("rejected"))


def latest_good_replies(replies: DataFrame) -> DataFrame:
    """Each user's latest reply per roster tool that is not an error envelope."""
    decoded = roster_replies_decoded(replies)
    error_envelope = F.col("outcome").isin("error", "transient") & (
        F.col("diagnostic") != "invalid json")
    good = decoded.where(~error_envelope).select(
        F.col("response_id").alias("reply_id"), "user_key", "tool_name", "fetched_at")
    latest = good.groupBy("user_key", "tool_name").agg(
        F.max_by("reply_id", F.struct("fetched_at", "reply_id")).alias("reply_id"))
    return latest.select("reply_id")


def roster_shops(replies: DataFrame, tool_name: str) -> DataFrame:
    """Shops of one roster tool from each user's latest good reply, with ``ord``."""
    keep = latest_good_replies(replies)
    if tool_name == TEXT_TOOL:
        shops = roster_from_text(replies).join(keep, "reply_id", "left_semi").select(
            "user_key", "user_ord", F.col("line_ord").alias("ord"), "sid",
            F.lit(None).cast("string").alias("profile_id"), "name", "country")
    else:
        shops = normalize_roster(replies).where(~F.col("rejected")).join(
            keep, "reply_id", "left_semi").select(
            "user_key", "user_ord", F.col("record_ord").alias("ord"), "sid", "profile_id",
            "name", "country")
    return shops.withColumn("tool_name", F.lit(tool_name))


def dedupe_roster(replies: DataFrame, tool_name: str) -> DataFrame:
    """First occurrence of each shop across users; that user owns the shop.

    The key is the sid, else the advertising profile id; order is credential
    order, then line or record order.  Done as one aggregate (``min_by``), which
    combines map-side, so a hot key never gathers in one task.
    """
    shops = roster_shops(replies, tool_name).withColumn(
        "shop_key", F.coalesce("sid", "profile_id")).where(F.col("shop_key").isNotNull())
    first = shops.groupBy("tool_name", "shop_key").agg(F.min_by(
        F.struct("user_key", "user_ord", "ord", "sid", "profile_id", "name", "country"),
        F.struct("user_ord", "ord", "user_key")).alias("s"))
    return first.select("tool_name", "shop_key", "s.user_key", "s.user_ord",
                        "s.sid", "s.profile_id", "s.name", "s.country", F.col("s.ord").alias("ord"))


def roster(replies: DataFrame, tool_name: str) -> DataFrame:
    """``dedupe_roster`` without the ordering column."""
    return dedupe_roster(replies, tool_name).drop("ord")


def roster_sids(replies: DataFrame, tool_name: str = TEXT_TOOL) -> DataFrame:
    """Distinct non-null shop ids of a roster (any user)."""
    return dedupe_roster(replies, tool_name).where(F.col("sid").isNotNull()).select(
        "sid").distinct()


def discover_rosters(replies: DataFrame) -> DataFrame:
    """Both rosters, deduplicated per tool: one row per tool and shop key."""
    return roster(replies, TEXT_TOOL).unionByName(roster(replies, JSON_TOOL))


def store_rosters(replies: DataFrame, path: str) -> DataFrame:
    """Write the roster snapshot, failing (and storing nothing) if a tool has no shops.

    JSON records that name no shop are written beside it, to ``<path>-rejects``.

    Returns the stored table read back.
    """
    rosters = discover_rosters(replies)
    counts = {r["tool_name"]: r["n"] for r in
              rosters.groupBy("tool_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = [t for t in (TEXT_TOOL, JSON_TOOL) if not counts.get(t)]
    if empty:
        raise ValueError(f"empty shop roster for tool(s): {', '.join(empty)}")
    rosters.write.mode("errorifexists").partitionBy("tool_name").parquet(path)
    rejected_roster_records(replies).write.mode("errorifexists").parquet(f"{path}-rejects")
    spark = replies.sparkSession
    return spark.read.parquet(path).select(
        "tool_name", "shop_key", "user_key", "user_ord", "sid", "profile_id", "name", "country")


def rejected_roster_records(replies: DataFrame) -> DataFrame:
    """JSON roster records that name no shop (neither sid nor profile id)."""
    return normalize_roster(replies).where(F.col("rejected"))
