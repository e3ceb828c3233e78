"""Running cases end to end and writing their reports.

For each case the long comparison table is written once (cutting the lineage
of decoding, scoping and aligning) and every report is derived from that
stored table: ranked per-metric detail partitioned by case, metric and period,
metric and case summaries, the case context, run-log rows, the batches lost to
timeouts, quarantined pages and the warehouse rows scoping set aside.

All tables of a run are published together (``sources.versions``).  Running a case
again for the same period replaces its tables and leaves other cases alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.operators import compare, report
from twinbook.plans import cases as C
from twinbook.plans.user_case import UserCase
from twinbook.session import work_dir
from twinbook.sources import envelope, landing, versions
from twinbook.sources.tables import Tables

# Cases, or tools to decode, that are worked on at a time.
SIDE_BY_SIDE = 4
DETAIL_COLUMNS = ("case_name", "metric", "period", "position")


def report_files(spec: C.CaseSpec) -> dict[str, str]:
    """Report file name per tool field: '{prefix}_{db_field}_{period}.xlsx'."""
    return {tool: report.file_name(spec.table_name, db, spec.period) for tool, db in spec.pairs}


def ranked_detail(long: DataFrame, spec: C.CaseSpec) -> DataFrame:
    """Per-metric ranked detail with the partition columns of the report table."""
    ranked = report.ranked_report(long, list(spec.keys))
    return ranked.select(
        F.lit(spec.name).alias("case_name"), F.col("db_field").alias("metric"),
        F.lit(spec.period).alias("period"), "position", *spec.keys,
        "tool_value", "db_value", "diff", "diff_rate")


def result_name(spec: C.CaseSpec) -> str:
    """The name under which a case's tables are published: one result per case and period."""
    return f"{spec.name} {spec.period}"


def run_case(t: Tables, case: str | UserCase, out_dir: str, cleaner=None) -> DataFrame:
    """Run one case, shipped or the caller's own, and publish all of its tables under ``out_dir``.

    ``versions.current(spark, out_dir, table)`` reads them.  What an earlier run of
    the case for the same period published there is replaced, but for the run log,
    whose earlier rows stay under ``out_dir``/run_log.

    Returns the stored long comparison table.
    """
    result, long = write_case(t, case, out_dir, cleaner)
    result.publish()
    return long


def write_case(t: Tables, case: str | UserCase, out_dir: str, cleaner=None) -> tuple[versions.Result, DataFrame]:
    """Write all tables of one case; return them, still to be published, and the long comparison table."""
    spark = t.spark
    spec, build = (case.spec, case.sides) if isinstance(case, UserCase) else C.CASES[case]
    result = versions.Result(spark, out_dir, result_name(spec))
    if t.decoded_calls(spec.tool_name) is None:
        calls = envelope.with_counts(envelope.decode(C.calls_of(t, spec.tool_name)))
        t.use_decoded(result.write(calls, "decoded_calls"), spec.tool_name)
    sides = build(t)
    with ThreadPoolExecutor(2) as pool:
        sides.tool, sides.db = pool.map(result.write, (sides.tool, sides.db), ("tool_side", "db_side"))
    long = result.write(C.reconcile_case(sides, cleaner), "long")
    calls, decoded = C.calls_of(t, spec.tool_name), t.decoded_calls(spec.tool_name)
    context = ("case_name STRING, tool_name STRING, table_name STRING, period STRING, tolerance DOUBLE",
               (spec.name, spec.tool_name, spec.table_name, spec.period, float(spec.tolerance)))
    reports = {
        "metric_summary": lambda: compare.metric_summary(long, spec.pairs),
        "case_summary": lambda: C.summary(long, sides),
        "context": lambda: spark.createDataFrame([context[1]], context[0]),
        "skipped": lambda: landing.skipped_batches(calls, decoded),
        "rejects": lambda: envelope.response_rejects(calls, decoded),
        "db_excluded": lambda: C.excluded_db(sides),
        "db_outside_roster": lambda: C.outside_roster(t, spec),
        "run_log": lambda: compare.run_log_rows(long, spec.pairs, spec.name, spec.tool_name, spec.table_name,
                                                report_files(spec), C.EXCEPTION_THRESHOLD),
    }

    def write_report(name: str) -> None:
        frame = reports[name]()
        if frame is not None:
            result.write(frame, name)

    # The reports are small and independent: Spark runs their jobs side by side.
    with ThreadPoolExecutor(4) as pool:
        jobs = [pool.submit(result.write, ranked_detail(long, spec), "detail", "case_name", "metric", "period")]
        jobs += [pool.submit(write_report, name) for name in reports]
        for job in jobs:
            job.result()
    return result, long


def store_decoded(t: Tables, path: str, names=None) -> Tables:
    """Decode the landed calls of every case once, store them by tool, and let the cases read them.

    Decoding JSON is the costliest step and every case needs it; storing the
    decoded calls also cuts the lineage, so a lost executor re-reads the stored
    table instead of re-decoding.  A case reads the calls of its own tool only.  The
    records' own JSON text is left out: cases read fields.

    Returns the tables to run the cases on; ``t`` stays as it is.
    """
    def store(tool: str) -> DataFrame:
        decoded = envelope.with_counts(envelope.decode(C.calls_of(t, tool), record_text=False))
        decoded.write.parquet(f"{path}/{tool}")
        return t.spark.read.schema(decoded.schema).parquet(f"{path}/{tool}")

    tools = list(dict.fromkeys(C.CASES[name][0].tool_name for name in names or C.CASES))
    out = t.replacing()
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        for tool, stored in zip(tools, pool.map(store, tools)):
            out.use_decoded(stored, tool)
    return out


def run_suite(t: Tables, out_dir: str, names=None) -> DataFrame:
    """Run every case; return the combined run log published under ``out_dir``.

    Much of a case is planning and small jobs, so some cases run side by side.
    """
    t = store_decoded(t, work_dir(t.spark, "decoded-calls"), names)
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        for result, _ in pool.map(lambda name: write_case(t, name, out_dir), names or C.CASES):
            result.publish()
    return versions.current(t.spark, out_dir, "run_log")


def suite_summary(t: Tables, names=None, work: str | None = None) -> DataFrame:
    """Verdict and key counts of every case, one row per case.

    With ``work`` the decoded calls are stored there once and shared by all cases.
    """
    if work is not None:
        t = store_decoded(t, f"{work}/decoded_calls", names)
    parts = []
    for name in names or C.CASES:
        spec, build = C.CASES[name]
        sides = build(t)
        summary = C.summary(C.reconcile_case(sides), sides)
        parts.append(summary.select(F.lit(spec.name).alias("case_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
