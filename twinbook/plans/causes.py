"""Why a settlement comparison fails: the data fault without which it would pass."""

from __future__ import annotations

from decimal import Context, Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from twinbook.functions.period import month_label
from twinbook.functions.text import exact, strip
from twinbook.operators import compare
from twinbook.plans import cases as C
from twinbook.sources import roster
from twinbook.sources.envelope import Number, parse, written
from twinbook.sources.tables import Tables

KEYS = ["sid", "msku", "month"]
TOOL_METRICS = [tool for tool, _ in C.SETTLEMENT_PAIRS]
DB_METRICS = [db for _, db in C.SETTLEMENT_PAIRS]
# The faults looked for; the first that explains a failed row names its cause.
FAULTS = ("sku_text", "unknown_shop", "double_load", "repeated_record")


def plain(value: object) -> object:
    """A parsed JSON value in one form for all equal values: fields in order, numbers without padding."""
    if isinstance(value, Number):
        try:
            number = Decimal(value)
        except InvalidOperation:                               # an exponent beyond any number's
            return value
        return Number(number.normalize(Context(prec=len(value))) if number else 0)
    if isinstance(value, dict):
        return {k: plain(value[k]) for k in sorted(value)}
    return [plain(v) for v in value] if isinstance(value, list) else value


@F.pandas_udf(StringType())
def same_record(records: pd.Series) -> pd.Series:
    """JSON texts, equal where the parsed records are."""
    return records.map(lambda record: written(plain(parse(record))))


def tool_sums(t: Tables) -> DataFrame:
    """API metrics per key, and as ``once_*`` with equal records counted once."""
    records, _ = C.settlement_tool(t)
    values = records.select("sid", "msku", F.col("reportDateMonth").alias("month"),
                            F.sha2(same_record("record"), 256).alias("content"),
                            *[exact(records, m).alias(m) for m in TOOL_METRICS])
    return sums_and_once(values, "content", TOOL_METRICS)


def db_sums(t: Tables) -> DataFrame:
    """Warehouse metrics per key, also as ``once_*`` without repeated loads, for ``known`` and other shops."""
    table = t.settlement_daily.where(F.col("settlement_date").between(C.START_DATE, C.END_DATE))
    content = F.sha2(F.to_json(F.struct(*[c for c in table.columns if c != "loaded_at"])), 256)
    values = table.select(F.col("sid").cast("string").alias("sid"), "msku",
                          month_label(F.col("settlement_date")).alias("month"), content.alias("content"),
                          *[exact(table, m).alias(m) for m in DB_METRICS])
    known = C.sids(t, roster.TEXT_TOOL).select("sid", F.lit(True).alias("known"))
    return sums_and_once(values, "content", DB_METRICS).join(known, "sid", "left").fillna(False, ["known"])


def sums_and_once(rows: DataFrame, content: str, metrics: list[str]) -> DataFrame:
    """Sums of the metrics per key over all rows, and over the rows of different content."""
    different = rows.groupBy(*KEYS, content).agg(
        *[F.sum(m).alias(m) for m in metrics], *[F.min(m).alias(f"once_{m}") for m in metrics])
    return different.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for m in metrics for c in (m, f"once_{m}")])


def once(sums: DataFrame, metrics: list[str]) -> DataFrame:
    """The sums without repetitions, under the metrics' own names."""
    return sums.select(*KEYS, *[F.col(f"once_{m}").alias(m) for m in metrics])


def difference_causes(t: Tables, folder: str) -> DataFrame:
    """Every failed row of the settlement case with its ``cause``.

    A cause is the first fault of FAULTS without which the row passes: skus that
    differ in case or outer spaces, warehouse rows under a shop that no roster
    knows, warehouse rows loaded twice, and API records sent twice.  Other rows
    are 'one_sided', have 'no_number' on a side, or differ in 'value'.  Both
    sides' sums and the failed rows are stored under ``folder``.
    """
    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return t.spark.read.parquet(f"{folder}/{name}")

    tool, every = stored(tool_sums(t), "tool_sums"), stored(db_sums(t), "db_sums")
    db = every.where("known")

    def judged(tool: DataFrame, db: DataFrame, **scope) -> DataFrame:
        return compare.reconcile_long(tool, db, KEYS, C.SETTLEMENT_PAIRS, C.TOLERANCE, **scope)

    failed = stored(judged(tool, db, scope_keys=["sid", "msku"]).where("not passed"), "failed")

    def one_sku(side: DataFrame) -> DataFrame:
        return side.withColumn("msku", F.lower(strip(F.col("msku"))))

    strays = every.where("not known").groupBy("msku", "month").agg(*[F.sum(m).alias(m) for m in DB_METRICS])
    adopted = failed.select(*KEYS).distinct().join(strays, ["msku", "month"])
    passing = {
        "sku_text": judged(one_sku(tool), one_sku(db)),
        "unknown_shop": judged(tool, db.select(*KEYS, *DB_METRICS).unionByName(adopted)),
        "double_load": judged(tool, once(db, DB_METRICS)),
        "repeated_record": judged(once(tool, TOOL_METRICS), db),
    }
    out = failed.withColumn("written_msku", F.col("msku"))
    for fault in FAULTS:
        if fault == "sku_text":
            out = one_sku(out)
        out = out.join(passing[fault].where("passed").select(*KEYS, "tool_field", F.lit(fault).alias(fault)),
                       [*KEYS, "tool_field"], "left").withColumn("msku", F.col("written_msku"))
    rest = (F.when(F.col("presence") != "both", "one_sided")
            .when(F.col("tool_value").isNull() | F.col("db_value").isNull(), "no_number").otherwise("value"))
    return out.select(*KEYS, "tool_field", "diff", F.coalesce(*FAULTS, rest).alias("cause"))
