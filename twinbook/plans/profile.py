"""How much of a case's data survives cleaning and scoping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinbook.plans import cases as C
from twinbook.sources import envelope
from twinbook.sources.tables import Tables


def clean_profile(t: Tables, work: str) -> DataFrame:
    """Settlement rows before and after cleaning, warehouse rows in scope, and each metric's present values.

    The payloads are read and decoded once.  The decoded calls and the cleaned
    rows are stored under ``work``, and all counts are made from them.
    """
    spark, tool = t.spark, C.SETTLEMENT.tool_name

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    calls = stored(envelope.decode(C.calls_of(t, tool)), "calls")
    sides = C.build_settlement(t.replacing().use_decoded(calls, tool))
    sides.tool = stored(sides.tool, "cleaned")
    raw = calls.agg(F.coalesce(F.sum(F.array_size("items")), F.lit(0))).scalar()
    db = C.scoped_db(sides).agg(F.count(F.lit(1))).scalar()
    fields = [tool for tool, _ in sides.spec.pairs]
    clean = sides.tool.agg(F.count(F.lit(1)).alias("clean_rows"), F.array(*[
        F.struct(F.lit(f).alias("tool_field"), F.count(f).alias("non_null")) for f in fields]).alias("fields"))
    return clean.select(raw.alias("raw_rows"), "clean_rows", db.alias("db_rows"), F.inline("fields")).select(
        "tool_field", "raw_rows", "clean_rows", "db_rows", "non_null")
