"""Which API field reports the same numbers as which warehouse column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinbook.functions.text import EXACT, exact, to_exact
from twinbook.functions.verdict import abs_diff
from twinbook.plans import cases as C
from twinbook.sources.tables import Tables

KEYS = ["sid", "asin", "report_date"]
# Fields that identify a record; they are no metrics.
KEY_FIELDS = ("asin", "sid", "sids", "report_date")


def field_pairing(t: Tables) -> DataFrame:
    """Every number field of product-performance records against every warehouse order metric.

    ``compared`` counts the shop, asin and month keys where both sums are there and
    not both zero, ``agreeing`` those equal within the cases' tolerance.  ``best``
    marks the metric that a field agrees with most, if with any.
    """
    records, _ = C.performance_tool(t, [], every_field=True)
    values = records.select(*KEYS, F.explode("fields").alias("tool_field", "text")).where(
        ~F.col("tool_field").isin(*KEY_FIELDS)).withColumn("value", to_exact(F.col("text"))).where("value is not null")
    tool = values.groupBy(*KEYS, "tool_field").agg(F.sum("value").cast(EXACT).alias("value"))

    metrics = [db for _, db in C.ORDER_PAIRS]
    rows = C.build_orders(t).db
    db = rows.groupBy(F.col("sid").cast("string").alias("sid"), "asin", "report_date").agg(
        *[F.sum(exact(rows, m)).cast(EXACT).alias(f"db_{m}") for m in metrics])

    counts = []
    for m in metrics:
        other = F.col(f"db_{m}")
        compared = F.col("value").isNotNull() & other.isNotNull() & ((F.col("value") != 0) | (other != 0))
        agreeing = compared & (abs_diff(F.col("value"), other) <= F.lit(str(C.TOLERANCE)).cast(EXACT))
        counts.append(F.struct(F.lit(m).alias("db_field"), F.count_if(compared).alias("compared"),
                               F.count_if(agreeing).alias("agreeing")))
    pairs = tool.join(db, KEYS, "left").groupBy("tool_field").agg(F.array(*counts).alias("pairs")).select(
        "tool_field", F.inline("pairs"))
    share = F.when(F.col("compared") > 0, F.col("agreeing") / F.col("compared"))
    order = Window.partitionBy("tool_field").orderBy(F.desc_nulls_last("share"), F.desc("agreeing"), "db_field")
    return pairs.withColumn("share", share).withColumn(
        "best", (F.row_number().over(order) == 1) & (F.col("agreeing") > 0))
