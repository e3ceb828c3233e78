"""Where the differences of the keyword advertising case arise, from shop down to keyword."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinbook.operators import compare
from twinbook.plans import cases as C
from twinbook.sources import versions
from twinbook.sources.tables import Tables

ENTITIES = ("campaign_id", "ad_group_id", "keyword_id")
KEYS = ("sid", "report_date", *ENTITIES)
#: Levels and the keys they are compared at, each one longer than the one before.
LEVELS = {"shop": KEYS[:2], "campaign": KEYS[:3], "ad_group": KEYS[:4], "keyword": KEYS}


def ad_drilldown(t: Tables, out_dir: str) -> DataFrame:
    """Every comparison that failed at any level, with the failed comparisons right below it.

    ``children_failed`` is 0 where a difference arises.  Publishes the failures and
    a ``summary`` that counts all compared keys and metrics under ``out_dir``.
    """
    result = versions.Result(t.spark, out_dir, "ad_drilldown")
    sides = C.build_ads(t, C.AD_KEYWORD, ENTITIES)
    sides.tool = result.write(sides.tool, "tool_side")           # read twice: for its shops and its sums
    grains = [compare.Grain(keys, C.AD_PAIRS) for keys in LEVELS.values()]
    tables = compare.each_grain(sides.tool, C.scoped_db(sides), KEYS, grains, C.TOLERANCE)
    long = result.write(reduce(DataFrame.unionByName, [
        table.select(F.lit(level).alias("level"), "*") for level, table in zip(LEVELS, tables)]), "long")
    result.write(compare.case_summary(long, None), "summary")
    failed = result.write(with_children(long.where(~F.col("passed")).drop("passed")), "failures")
    result.publish()
    return failed


def with_children(failed: DataFrame) -> DataFrame:
    """Add how many failures of the same metric one level down belong to each failure."""
    above = dict(zip(list(LEVELS)[1:], LEVELS))
    level = F.col("level")
    parent = [reduce(lambda c, lower: c.when(level == lower, above[lower]), above, F.when(F.lit(False), ""))]
    parent += [F.when(level.isin([low for low, high in above.items() if k in LEVELS[high]]), F.col(k)) for k in KEYS]
    on = ["level", *KEYS, "tool_field"]
    counts = failed.where(level.isin(list(above))).select(
        *[p.alias(f"_{c}") for p, c in zip([*parent, F.col("tool_field")], on)]).groupBy(
        *[f"_{c}" for c in on]).agg(F.count(F.lit(1)).alias("children_failed"))
    joined = failed.join(counts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on], "left")
    return joined.select(*failed.columns, F.coalesce("children_failed", F.lit(0)).cast("long").alias("children_failed"))
