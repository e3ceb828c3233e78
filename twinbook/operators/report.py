"""Report shapes: ordered detail, ranked exceptions, labels, run-log rows."""

from __future__ import annotations

import re

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from twinbook.functions.period import report_period_label
from twinbook.session import checkpoint_base
from twinbook.functions.text import to_exact


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                name: str = "position") -> DataFrame:
    """Exact 1-based rank of each row within its group, for a total ``order``.

    A window partitioned by the group would sort a whole group (a whole metric
    of a large case) in one task.  Instead rows are range-partitioned on
    (group, order) and sorted per partition; each partition counts its rows per
    group, a tiny table of those counts (at most partitions x groups rows, so
    safe to broadcast) gives every partition its offset, and the rank is the
    offset plus the row's position in its partition.

    The sorted rows are checkpointed (to the shared checkpoint folder) before
    they are read twice: partition ids must be the same in both reads, and
    adaptive execution may otherwise coalesce the two range shuffles
    differently.
    """
    group_cols = [F.col(g) for g in group]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *group_cols, *order).sortWithinPartitions(
        *group_cols, *order)
    checkpoint_base(df.sparkSession)
    tagged = ordered.withColumns({
        "_pid": F.spark_partition_id(),
        "_idx": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in group],
                             "_offset", "_first")
    cond = [F.col("_pid") == F.col("_o_pid")] + [
        F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group]
    joined = tagged.join(F.broadcast(offsets.withColumnRenamed("_pid", "_o_pid")), cond)
    rank = (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, rank).drop(
        "_pid", "_idx", "_o_pid", "_offset", "_first", *[f"_g_{g}" for g in group])


def _failures_first_order(keys: Sequence[str]) -> list[Column]:
    return [F.col("passed").asc()] + [F.col(k).asc_nulls_last() for k in keys]


def failures_first(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-metric detail with failed keys first, then keys ascending (nulls last)."""
    ranked = rank_within(long, ["tool_field"], _failures_first_order(keys))
    return ranked.select("tool_field", "position", *keys, "tool_value", "db_value",
                         "diff", "passed")


def ranked_report(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-metric exception report: relative difference descending, nulls last;
    equal rates keep the failures-first order."""
    order = [F.col("diff_rate").desc_nulls_last()] + _failures_first_order(keys)
    ranked = rank_within(long, ["tool_field"], order)
    return ranked.select("tool_field", "db_field", "position", *keys, "tool_value",
                         "db_value", "diff", "diff_rate")


# ---------------------------------------------------------------- labels

# Characters not allowed in report file names.
_UNSAFE_NAME = r'[<>:"/\\|?*\x00-\x1F]+'


def report_prefix(table_name: Column) -> Column:
    """Table name without schema, a leading 'sp_' and a trailing '_report'."""
    stem = F.substring_index(table_name, ".", -1)
    stem = F.when(stem.startswith("sp_"), F.substr(stem, F.lit(4))).otherwise(stem)
    stem = F.when(stem.endswith("_report"), F.left(stem, F.length(stem) - 7)).otherwise(stem)
    return F.when(stem == "", F.lit("report")).otherwise(stem)


def file_name(table_name: str, db_field: str, period: str) -> str:
    """'{prefix}_{db_field}_{period}.xlsx' made safe as a file name."""
    prefix = table_name.rpartition(".")[2].removeprefix("sp_").removesuffix("_report") or "report"
    return re.sub(_UNSAFE_NAME, "_", f"{prefix}_{db_field}_{period}.xlsx").strip(" .")


def _display(c: Column) -> Column:
    """A number as text; an integral value shows no fraction; null shows ''."""
    as_text = c.cast("string")
    integral = F.when(c.cast("double") == F.floor(c.cast("double")),
                      F.floor(c.cast("double")).cast("bigint").cast("string"))
    return F.coalesce(integral, as_text, F.lit(""))


def report_stem(report_file: Column) -> Column:
    """The report's file name without directories and without its last extension."""
    name = F.regexp_extract(report_file, r"([^/]*)$", 1)
    return F.when(F.instr(name, ".") > 1,
                  F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def result_text() -> Column:
    """The tracker result text of a run-log row: time, counts, report name, file."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("查询时间："), _display(F.col("query_time"))),
        F.concat(F.lit("查询结果数量："), _display(F.col("result_count"))),
        F.concat(F.lit("异常数量："), _display(F.col("exception_count"))),
        report_stem(F.col("report_file")), F.col("report_file"))


def report_labels(log: DataFrame) -> DataFrame:
    """Report-name prefix, report stem and the tracker result text of run-log rows."""
    return log.select("run_id", "case_name", "tool_field", "db_field",
                      report_prefix(F.col("table_name")).alias("prefix"),
                      report_stem(F.col("report_file")).alias("report_stem"),
                      result_text().alias("result_text"))


# Argument names giving a request's start and end dates, in order of preference.
START_ARGS = ("report_start_date", "start_date", "startDate", "settlement_start_date")
END_ARGS = ("report_end_date", "end_date", "endDate", "settlement_end_date")


def period_label(calls: DataFrame) -> DataFrame:
    """Per request: its report period as 'Y年M月' or 'Y年M月-Y年M月'.

    The arguments of the request's first page and attempt are used.
    """
    first = calls.groupBy("request_id").agg(F.min_by(
        F.struct("tool_name", "arguments"), F.struct("page_no", "attempt", "response_id")).alias("c"))
    names = START_ARGS + END_ARGS + ("report_date",)
    schema = "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"
    args = F.from_json(F.col("c.arguments"), schema)

    def first_present(keys):
        return F.coalesce(*[F.when(args[k] != "", args[k]) for k in keys])

    def as_date(c):
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "yyyy-M-d"))

    start_text, end_text = first_present(START_ARGS), first_present(END_ARGS)
    in_report = F.regexp_extract_all(args["report_date"], F.lit(r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"), F.lit(1))
    report_dates = F.filter(F.transform(in_report, as_date), lambda d: d.isNotNull())
    start = F.when(start_text.isNotNull(), as_date(start_text)).otherwise(
        F.try_element_at(report_dates, F.lit(1)))
    end = F.when(start_text.isNotNull(), as_date(end_text)).otherwise(
        F.coalesce(F.try_element_at(report_dates, F.lit(2)), F.try_element_at(report_dates, F.lit(1))))
    label = F.coalesce(report_period_label(start, end), F.lit("unknown_period"))
    return first.select("request_id", F.col("c.tool_name").alias("tool_name"), label.alias("label"))


# ---------------------------------------------------------------- profiles

def cast_failures(records: DataFrame, fields_by_tool: dict[str, Sequence[str]]) -> DataFrame:
    """Per tool and metric field: present values, non-numeric ones, and their
    distinct texts (sorted by code point).

    ``records`` holds exploded records with ``tool_name`` and ``fields``.  Values
    are counted per distinct text first, so a common text is one row.
    """
    expected = records.sparkSession.createDataFrame(
        [(t, f) for t, fs in fields_by_tool.items() for f in fs], "tool_name STRING, field STRING")
    values = (records.select("tool_name", F.explode("fields").alias("field", "value"))
              .where(F.col("value").isNotNull())
              .groupBy("tool_name", "field", "value").agg(F.count(F.lit(1)).alias("n")))
    failed = to_exact(F.col("value")).isNull()
    counts = values.groupBy("tool_name", "field").agg(
        F.sum("n").alias("present"), F.sum(F.when(failed, F.col("n"))).alias("failed"),
        F.array_sort(F.collect_list(F.when(failed, F.col("value")))).alias("distinct_failed_values"))
    out = expected.join(counts, ["tool_name", "field"], "left")
    return out.select(
        "tool_name", "field", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("distinct_failed_values", F.array().cast("array<string>")).alias(
            "distinct_failed_values"))
