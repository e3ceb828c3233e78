"""Aligning two sides and judging every key and metric.

Both sides are projected onto shared key names (text) and exact metric values,
tagged, unioned and summed in **one** ``groupBy`` over the keys.  That plans a
single exchange with map-side partial aggregation, so a hot key is collapsed
before the shuffle, and grouping treats null keys as equal -- the same result
as a null-safe full outer join of two aggregates, at a quarter of the shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from twinbook.functions.text import EXACT, exact, strip, to_exact
from twinbook.functions.verdict import (
    abs_diff, diff_rate, exception_flag, presence, tolerance_passed,
)

Pairs = Sequence[tuple[str, str]]

_SIDE = "_side"
_TOOL, _DB = "tool", "db"
_HAS_TOOL, _HAS_DB = "_has_tool", "_has_db"


def pairs_of(*items: str | tuple[str, str]) -> list[tuple[str, str]]:
    """Metric pairs (tool field, db field); a single name is the same on both sides."""
    return [(i, i) if isinstance(i, str) else (i[0], i[1]) for i in items]


def aligned(df: DataFrame, keys: Sequence[str], metrics: Sequence[str],
            side: str, key_sources: Sequence[str] | None = None) -> DataFrame:
    """Project one side onto text keys and exact metrics ``_m0, _m1, ...``.

    ``key_sources`` names the side's own key columns when they differ from the
    shared ``keys``.  Metrics that are text are read by one expression over all of
    them: one for each makes a method too long for the JVM to compile.
    """
    sources = list(key_sources) if key_sources is not None else list(keys)
    cols: list[Column] = [F.col(s).cast("string").alias(k) for s, k in zip(sources, keys)]
    texts = [i for i, m in enumerate(metrics) if isinstance(df.schema[m].dataType, StringType)]
    cols += [exact(df, m).alias(f"_m{i}") for i, m in enumerate(metrics) if i not in texts]
    if texts:
        cols.append(F.transform(F.array(*[F.col(metrics[i]) for i in texts]), lambda c: to_exact(c)).alias("_texts"))
    out = df.select(*cols, F.lit(side).alias(_SIDE))
    return out.select(*keys, *[F.get("_texts", F.lit(texts.index(i))).alias(f"_m{i}") if i in texts else f"_m{i}"
                               for i in range(len(metrics))], _SIDE)


def _in_tool_scope(sums: DataFrame, scope_keys: Sequence[str]) -> Column:
    """True where some tool-side key shares this key's trimmed scope key.

    Evaluated as a window over the aligned sums partitioned by the trimmed scope
    key: one shuffle of already-aggregated rows instead of reading the tool side
    a second time for a semi-join.  Blank scope keys never match.
    """
    trimmed = [strip(F.col(k)) for k in scope_keys]
    w = Window.partitionBy(*trimmed)
    filled = F.lit(True)
    for c in trimmed:
        filled = filled & c.isNotNull() & (c != "")
    return filled & F.max(F.col(_HAS_TOOL)).over(w)


def side_sums(tool: DataFrame, db: DataFrame, keys: Sequence[str], pairs: Pairs,
              db_keys: Sequence[str] | None = None,
              scope_keys: Sequence[str] | None = None) -> DataFrame:
    """One row per key found on either side: ``_t{i}``/``_d{i}`` sums and presence flags.

    A side whose values for a key are all null sums to null.  With
    ``scope_keys`` the db side is restricted to keys whose trimmed scope key
    occurs on the tool side (db-only keys outside that scope are dropped).
    """
    t = aligned(tool, keys, [p[0] for p in pairs], _TOOL)
    d = aligned(db, keys, [p[1] for p in pairs], _DB, db_keys)
    is_tool = F.col(_SIDE) == _TOOL
    aggs = []
    for i in range(len(pairs)):
        aggs.append(F.sum(F.when(is_tool, F.col(f"_m{i}"))).cast(EXACT).alias(f"_t{i}"))
        aggs.append(F.sum(F.when(~is_tool, F.col(f"_m{i}"))).cast(EXACT).alias(f"_d{i}"))
    aggs.append(F.max(is_tool).alias(_HAS_TOOL))
    aggs.append(F.max(~is_tool).alias(_HAS_DB))
    grouped = t.unionByName(d).groupBy(*keys).agg(*aggs)
    if not keys:
        grouped = grouped.where(F.col(_HAS_TOOL) | F.col(_HAS_DB))
    if scope_keys:
        scoped = {f"_d{i}": F.when(F.col("_in_scope"), F.col(f"_d{i}")) for i in range(len(pairs))}
        scoped[_HAS_DB] = F.col(_HAS_DB) & F.col("_in_scope")
        grouped = grouped.withColumn("_in_scope", _in_tool_scope(grouped, scope_keys)).where(
            F.col(_HAS_TOOL) | F.col("_in_scope")).withColumns(scoped).drop("_in_scope")
    return grouped


def out_of_scope(tool: DataFrame, db: DataFrame, keys: Sequence[str], pairs: Pairs,
                 scope_keys: Sequence[str]) -> DataFrame:
    """Db-side sums per key that tool-key scoping removes (with the keys)."""
    t = aligned(tool, keys, [], _TOOL)                        # only its keys count here
    d = aligned(db, keys, [p[1] for p in pairs], _DB)
    is_tool = F.col(_SIDE) == _TOOL
    aggs = [F.sum(F.when(~is_tool, F.col(f"_m{i}"))).cast(EXACT).alias(p[1])
            for i, p in enumerate(pairs)]
    grouped = t.unionByName(d, allowMissingColumns=True).groupBy(*keys).agg(
        *aggs, F.max(is_tool).alias(_HAS_TOOL), F.max(~is_tool).alias(_HAS_DB))
    out = grouped.withColumn("_in_scope", _in_tool_scope(grouped, scope_keys))
    return out.where(F.col(_HAS_DB) & ~F.col("_in_scope")).select(*keys, *[p[1] for p in pairs])


def _judge(df: DataFrame, tolerance: float) -> DataFrame:
    tv, dv = F.col("tool_value"), F.col("db_value")
    df = df.withColumn("diff", abs_diff(tv, dv))
    return df.withColumns({
        "passed": tolerance_passed(F.col("presence"), tv, dv, F.col("diff"), tolerance),
        "diff_rate": diff_rate(tv, dv, F.col("diff")),
    })


def long_from_sums(sums: DataFrame, keys: Sequence[str], pairs: Pairs,
                   tolerance: float = 0.01) -> DataFrame:
    """One row per key and metric pair: values, presence, diff, passed, diff_rate."""
    per_metric = F.array(*[
        F.struct(F.lit(tf).alias("tool_field"), F.lit(df_).alias("db_field"),
                 F.col(f"_t{i}").alias("tool_value"), F.col(f"_d{i}").alias("db_value"))
        for i, (tf, df_) in enumerate(pairs)
    ])
    out = sums.select(*keys, presence(F.col(_HAS_TOOL), F.col(_HAS_DB)).alias("presence"),
                      F.inline(per_metric))
    out = _judge(out, tolerance)
    return out.select(*keys, "tool_field", "db_field", "tool_value", "db_value",
                      "presence", "diff", "passed", "diff_rate")


def reconcile_long(tool: DataFrame, db: DataFrame, keys: Sequence[str], pairs: Pairs,
                   tolerance: float = 0.01, db_keys: Sequence[str] | None = None,
                   scope_keys: Sequence[str] | None = None) -> DataFrame:
    """Align two sides per key and judge every metric pair (the long table).

    ``scope_keys`` (a subset of ``keys``) restricts the db side to keys whose
    trimmed scope key the tool side reported.
    """
    sums = side_sums(tool, db, keys, pairs, db_keys, scope_keys)
    return long_from_sums(sums, keys, pairs, tolerance)


def reconcile_wide(tool: DataFrame, db: DataFrame, keys: Sequence[str], pairs: Pairs,
                   tolerance: float = 0.01, db_keys: Sequence[str] | None = None) -> DataFrame:
    """One row per key with both values, diff and verdict per pair, and row_status."""
    sums = side_sums(tool, db, keys, pairs, db_keys)
    pres = presence(F.col(_HAS_TOOL), F.col(_HAS_DB))
    sums = sums.withColumn("presence", pres)
    cols: list[Column] = [F.col(k) for k in keys] + [F.col("presence")]
    passed_cols = []
    for i, (tf, df_) in enumerate(pairs):
        tv, dv = F.col(f"_t{i}"), F.col(f"_d{i}")
        diff = abs_diff(tv, dv)
        ok = tolerance_passed(F.col("presence"), tv, dv, diff, tolerance)
        cols += [tv.alias(f"tool_{tf}"), dv.alias(f"db_{df_}"),
                 diff.alias(f"{tf}__{df_}_diff"), ok.alias(f"{tf}__{df_}_passed")]
        passed_cols.append(f"{tf}__{df_}_passed")
    out = sums.select(*cols)
    all_ok = F.lit(True)
    for c in passed_cols:
        all_ok = all_ok & F.col(c)
    return out.withColumn("row_status", F.when(all_ok, "pass").otherwise("fail"))


def reconcile_keys(tool: DataFrame, db: DataFrame, keys: Sequence[str],
                   db_keys: Sequence[str] | None = None) -> DataFrame:
    """Compare only the key sets: presence per distinct key, passed when on both."""
    sums = side_sums(tool, db, keys, [], db_keys)
    pres = presence(F.col(_HAS_TOOL), F.col(_HAS_DB))
    return sums.select(*keys, pres.alias("presence"), (pres == "both").alias("passed"))


@dataclass(frozen=True)
class Grain:
    """The dimensions one group of metric pairs is compared at."""
    keys: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]


def each_grain(tool: DataFrame, db: DataFrame, keys: Sequence[str], grains: Sequence[Grain],
               tolerance: float = 0.01, scope_keys: Sequence[str] | None = None) -> list[DataFrame]:
    """The long table of every grain, all from a single grouping-sets aggregate.

    Dimensions outside a grain are null in its rows.  ``scope_keys`` restricts the
    db side as in ``reconcile_long``, before anything is summed to a coarser
    grain: a total per shop then holds only the items that the tool side reported.
    """
    pairs = list(dict.fromkeys(p for g in grains for p in g.pairs))
    places = range(len(pairs))
    if scope_keys:
        rows = side_sums(tool, db, [*keys, *(k for k in scope_keys if k not in keys)], pairs, scope_keys=scope_keys)
    else:
        is_tool = F.col(_SIDE) == _TOOL
        both = aligned(tool, keys, [p[0] for p in pairs], _TOOL).unionByName(
            aligned(db, keys, [p[1] for p in pairs], _DB))
        rows = both.select(*keys, *[F.when(is_tool, F.col(f"_m{i}")).alias(f"_t{i}") for i in places],
                           *[F.when(~is_tool, F.col(f"_m{i}")).alias(f"_d{i}") for i in places],
                           is_tool.alias(_HAS_TOOL), (~is_tool).alias(_HAS_DB))
    aggs = [F.sum(f"{side}{i}").cast(EXACT).alias(f"{side}{i}") for i in places for side in ("_t", "_d")]
    aggs += [F.max(_HAS_TOOL).alias(_HAS_TOOL), F.max(_HAS_DB).alias(_HAS_DB), F.grouping_id(*keys).alias("_gid")]
    sums = rows.groupingSets([[F.col(k) for k in g.keys] for g in grains], *keys).agg(*aggs)
    out = []
    for g in grains:
        gid = sum(1 << (len(keys) - 1 - j) for j, k in enumerate(keys) if k not in g.keys)
        own = sums.where(F.col("_gid") == gid).select(
            *keys, _HAS_TOOL, _HAS_DB, *[F.col(f"{side}{pairs.index(p)}").alias(f"{side}{j}")
                                         for j, p in enumerate(g.pairs) for side in ("_t", "_d")])
        out.append(long_from_sums(own, keys, list(g.pairs), tolerance))
    return out


def reconcile_by_grain(tool: DataFrame, db: DataFrame, keys: Sequence[str],
                       grains: Sequence[Grain], tolerance: float = 0.01,
                       scope_keys: Sequence[str] | None = None) -> DataFrame:
    """Each metric summed and judged at its own grain, combined into one long table (see ``each_grain``)."""
    return reduce(DataFrame.unionByName, each_grain(tool, db, keys, grains, tolerance, scope_keys))


def grand_total(tool: DataFrame, db: DataFrame, pairs: Pairs,
                tolerance: float = 0.01) -> DataFrame:
    """Whole-table totals per metric pair when a comparison has no dimensions."""
    return reconcile_long(tool, db, [], pairs, tolerance)


def with_exception(long: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Add ``exception``: the relative difference exceeds the threshold."""
    return long.withColumn("exception", exception_flag(F.col("diff_rate"), threshold))


def pairs_frame(long: DataFrame, pairs: Pairs) -> DataFrame:
    """A small table of the mapping, in mapping order, to keep metrics without rows."""
    spark = long.sparkSession
    return spark.createDataFrame(
        [(i, tf, df_) for i, (tf, df_) in enumerate(pairs)],
        "pair_ord INT, tool_field STRING, db_field STRING")


def metric_summary(long: DataFrame, pairs: Pairs) -> DataFrame:
    """Per metric pair: rows, failures, one-sided rows and a pass flag.

    Metrics without rows still appear, and pass.
    """
    counts = long.groupBy("tool_field").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("passed")).alias("failed_rows"),
        F.count_if(F.col("presence") == "tool_only").alias("tool_only_rows"),
        F.count_if(F.col("presence") == "db_only").alias("db_only_rows"))
    out = pairs_frame(long, pairs).join(counts, "tool_field", "left").fillna(
        0, ["total_rows", "failed_rows", "tool_only_rows", "db_only_rows"])
    return out.select(
        F.col("tool_field").alias("metric"), "tool_field", "db_field",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("total_rows", "failed_rows", "tool_only_rows", "db_only_rows")],
        (F.col("failed_rows") == 0).alias("passed"))


def case_summary(long: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    """One-row verdict counting keys: a key fails when any of its pairs fails.

    Without ``keys`` it counts every key of every metric, as cases do whose
    metrics are compared at different grains.
    """
    rows = long.select((~F.col("passed")).alias("_failed"), "presence") if keys is None else long.groupBy(*keys).agg(
        F.bool_or(~F.col("passed")).alias("_failed"),
        F.first("presence").alias("presence"))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_failed")).alias("failed_rows"),
        F.count_if(F.col("presence") == "tool_only").alias("tool_only_rows"),
        F.count_if(F.col("presence") == "db_only").alias("db_only_rows"),
    ).select((F.col("failed_rows") == 0).alias("passed"), "total_rows", "failed_rows",
             "tool_only_rows", "db_only_rows")


def run_log_rows(long: DataFrame, pairs: Pairs, case_name: str, tool_name: str,
                 table_name: str, report_files: dict[str, str] | None = None,
                 threshold: float = 0.001) -> DataFrame:
    """Run-log rows per metric pair: detail row count and exceptions (rate > threshold)."""
    counts = long.groupBy("tool_field").agg(
        F.count(F.lit(1)).alias("result_count"),
        F.count_if(exception_flag(F.col("diff_rate"), threshold)).alias("exception_count"))
    out = pairs_frame(long, pairs).join(counts, "tool_field", "left").fillna(
        0, ["result_count", "exception_count"])
    files = report_files or {}
    file_col = F.lit(None).cast("string")
    for tf, name in files.items():
        file_col = F.when(F.col("tool_field") == tf, F.lit(name)).otherwise(file_col)
    return out.select(
        F.lit(case_name).alias("case_name"), F.lit(tool_name).alias("tool_name"),
        F.lit(table_name).alias("table_name"), F.col("db_field").alias("metric"),
        "tool_field", "db_field", file_col.alias("report_file"),
        F.col("result_count").cast("bigint").alias("result_count"),
        F.col("exception_count").cast("bigint").alias("exception_count"))
