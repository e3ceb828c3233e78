"""Landing raw API pages as a validated, restartable record table.

``land_responses`` decodes each call that is not landed yet, once, and appends it
to the folder's table of decoded calls: pages with records, empty pages, rejects
and timeouts alike.  Each append is committed as a whole, so a stopped run leaves
nothing half-written and the next one completes it.

Records, rejects and paging summaries are made from that table and published
together.  A later attempt of a page or a timeout of its batch therefore replaces
what was there before, and landing in parts gives the same records as landing at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from twinbook.sources import envelope, versions

DEFAULT_MAX_PAGES = 1000


def _per_call(responses: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    calls = envelope.count_records(responses) if decoded is None else envelope.with_counts(decoded)
    return calls.withColumn("n_records", F.coalesce("n_records", F.lit(0)))


def page_audit(responses: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
               decoded: DataFrame | None = None) -> DataFrame:
    """Per request batch: pages, calls, records, declared total, seconds, timeout,
    failed pages and whether the page cap was reached with a full last page."""
    calls = _per_call(responses, decoded=decoded).withColumn(
        "_length", F.get_json_object("arguments", "$.length").try_cast("bigint"))
    pages = calls.groupBy("request_id", "page_no").agg(
        F.first("tool_name").alias("tool_name"), F.first("user_key").alias("user_key"),
        F.count(F.lit(1)).alias("calls"), F.sum("n_records").alias("records"),
        F.max_by("declared_total", F.when(F.col("declared_total").isNotNull(),
                                          F.struct("attempt", "response_id"))).alias("total"),
        F.sum("seconds").alias("seconds"),
        F.bool_or(F.col("status") == "timeout").alias("timed_out"),
        F.bool_or(F.col("outcome") == "ok").alias("has_ok"),
        F.max("_length").alias("length"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    out = pages.groupBy("request_id").agg(
        F.first("tool_name").alias("tool_name"), F.first("user_key").alias("user_key"),
        F.count(F.lit(1)).alias("pages"), F.sum("calls").alias("calls"),
        F.sum("records").alias("records"),
        F.max_by("total", F.when(F.col("total").isNotNull(), F.col("page_no"))).alias(
            "declared_total"),
        F.sum("seconds").alias("seconds"), F.bool_or("timed_out").alias("timed_out"),
        F.count_if(~F.col("has_ok")).alias("failed_pages"),
        F.max_by(F.struct("records", "length"), F.col("page_no")).alias("_last"),
        F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias("last_fetch"))
    reached = (F.col("pages") >= max_pages) & (F.col("_last.records") == F.col("_last.length"))
    return out.select(
        "request_id", "tool_name", "user_key", F.col("pages").cast("bigint"),
        F.col("calls").cast("bigint"), F.col("records").cast("bigint"),
        F.col("declared_total").cast("bigint"), "seconds", "timed_out",
        F.col("failed_pages").cast("bigint"),
        F.coalesce(reached, F.lit(False)).alias("max_pages_reached"),
        "first_fetch", "last_fetch")


def skipped_batches(responses: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Request batches with a timeout: all their pages are lost, even landed ones."""
    calls = _per_call(responses, decoded=decoded)
    out = calls.groupBy("request_id").agg(
        F.first("tool_name").alias("tool_name"), F.first("user_key").alias("user_key"),
        F.min_by("shop_values", F.struct("page_no", "attempt", "response_id")).alias("shop_values"),
        F.count_distinct(F.when(F.col("status") == "ok", F.col("page_no"))).alias("pages_landed"),
        F.sum("n_records").alias("records_lost"),
        F.min(F.when(F.col("status") == "timeout", F.col("fetched_at"))).alias("timed_out_at"),
        F.bool_or(F.col("status") == "timeout").alias("_timed_out"))
    return out.where(F.col("_timed_out")).select(
        "request_id", "tool_name", "user_key", "shop_values",
        F.col("pages_landed").cast("bigint"), F.col("records_lost").cast("bigint"),
        "timed_out_at")


def record_field_values(records: DataFrame) -> DataFrame:
    """One row per record and field present in it: the field's value as text."""
    return records.select("response_id", "record_ord", "request_id", "user_key",
                          F.explode("fields").alias("field_name", "field_value"))


def landing_selection(decoded: DataFrame) -> DataFrame:
    """Records of decoded calls: no timed-out batch, and per page its highest 'ok' attempt.

    The attempts are chosen by ids alone, before any record is moved.
    """
    calls = decoded.select("response_id", "request_id", "page_no", "attempt", "status", "outcome")
    best = envelope.without_timeouts(calls.where("outcome = 'ok'"), calls).groupBy("request_id", "page_no").agg(
        F.max("attempt").alias("attempt"))
    chosen = decoded.where("outcome = 'ok'").join(best, ["request_id", "page_no", "attempt"], "left_semi")
    return envelope.explode_records(chosen, [*envelope.RECORD_COLUMNS, "page_value", "declared_total"]).select(
        "response_id", "record_ord", "request_id", "user_key", "tool_name", "page_no", "page_value", "attempt",
        "record", "declared_total")


def with_call_ids(responses: DataFrame) -> DataFrame:
    """Calls that came without a ``response_id`` get one from their request, page and attempt.

    The same call always gets the same id, however often it is handed over.
    """
    derived = F.xxhash64("request_id", "page_no", "attempt")
    return responses.withColumn("response_id", F.coalesce("response_id", derived))


def landed_calls(spark: SparkSession, path: str) -> DataFrame | None:
    """Every landed call, decoded; None before the first landing."""
    try:
        return spark.read.parquet(f"{path}/calls")
    except AnalysisException:
        return None


def land_responses(responses: DataFrame, path: str) -> None:
    """Land the calls of ``responses`` that are not under ``path`` yet; safe to rerun after a stop.

    A call that ``responses`` holds several times lands once.
    """
    responses = with_call_ids(responses)
    landed = landed_calls(responses.sparkSession, path)
    if landed is not None:
        responses = responses.join(landed.select("response_id"), "response_id", "left_anti")
    envelope.decode(responses.dropDuplicates(["response_id"])).write.mode("append").parquet(f"{path}/calls")


def landed_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all landed calls."""
    return landing_selection(landed_calls(spark, path))


def publish_tables(spark: SparkSession, path: str) -> None:
    """Publish what the landed calls say, in place of what was published before.

    The tables under ``path``/tables are ``records`` (partitioned by tool), the
    quarantined calls ``response_rejects``, ``page_audit`` and ``skipped_batches``;
    ``versions.current`` reads them.  All four always describe the same calls.
    """
    calls = landed_calls(spark, path)
    result = versions.Result(spark, f"{path}/tables", "landing")
    result.write(landing_selection(calls), "records", "tool_name")
    result.write(envelope.response_rejects(calls, calls), "response_rejects")
    result.write(page_audit(calls, decoded=calls), "page_audit")
    result.write(skipped_batches(calls, calls), "skipped_batches")
    result.publish()
