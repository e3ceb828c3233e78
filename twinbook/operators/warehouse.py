"""Warehouse-side shapes: scoped scans, period rollups and latest-day values."""

from __future__ import annotations

import datetime
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinbook.functions.period import month_label, month_period_label
from twinbook.operators.scope import roster_keys, scope_to_roster


def warehouse_scan(spark: SparkSession, table: DataFrame, sids: DataFrame,
                   columns: Sequence[str], date_column: str,
                   start_date: str, end_date: str) -> DataFrame:
    """Rows of ``table`` for the listed shops within an inclusive date range.

    The dates are bound as named SQL parameters; the shop list is a DataFrame
    applied as a left-semi join, so it never passes through the driver.
    """
    cols = ", ".join(f"t.`{c}`" for c in columns)
    sql = (f"SELECT {cols} FROM {{table}} t LEFT SEMI JOIN {{sids}} s "
           f"ON t.sid = s._roster_sid "
           f"WHERE t.`{date_column}` BETWEEN :start_date AND :end_date")
    args = {"start_date": datetime.date.fromisoformat(start_date),
            "end_date": datetime.date.fromisoformat(end_date)}
    return spark.sql(sql, args=args, table=table, sids=roster_keys(table, sids))


def _sums(metrics: Sequence[str]) -> list[Column]:
    return [F.sum(m).alias(m) for m in metrics]


def period_rollup(table: DataFrame, sids: DataFrame, keys: Sequence[str],
                  metrics: Sequence[str], date_column: str, start_date: str,
                  end_date: str, label: str = "report_date") -> DataFrame:
    """Scope, inclusive date filter, and sums per keys and calendar month.

    Each month is labelled 'YYYY-MM-DD - YYYY-MM-DD' (its first and last day).
    """
    d = F.col(date_column)
    scoped = scope_to_roster(table, sids).where(
        (d >= F.lit(start_date).cast("date")) & (d <= F.lit(end_date).cast("date")))
    return scoped.groupBy(*keys, month_period_label(d).alias(label)).agg(*_sums(metrics))


def monthly_rollup(table: DataFrame, sids: DataFrame, keys: Sequence[str],
                   metrics: Sequence[str], date_column: str, start_date: str,
                   end_date: str) -> DataFrame:
    """As ``period_rollup``, with the month as 'yyyy-MM' under the date's name."""
    d = F.col(date_column)
    scoped = scope_to_roster(table, sids).where(
        (d >= F.lit(start_date).cast("date")) & (d <= F.lit(end_date).cast("date")))
    return scoped.groupBy(*keys, month_label(d).alias(date_column)).agg(*_sums(metrics))


def last_day(rows: DataFrame, keys: Sequence[str], period: Column, label: str, values: Sequence[str],
             date_column: str, tiebreak: Sequence[str], summed: Sequence[str] = ()) -> DataFrame:
    """Per keys and period: ``values`` of the latest row next to sums over all rows.

    The latest row has the greatest date, then the greatest ``tiebreak`` columns,
    then the greatest values themselves (nulls lowest), so the pick is total; its
    nulls stay null.  Dates and sums are hash-aggregated first.  Only rows of the
    latest day are then put in order, never the whole table.  The join builds its
    table from one row per key and period, so a partition of it is small wherever
    the partition of rows that it meets fits in memory.
    """
    totals = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], period.alias(label)).agg(
        F.max(date_column).alias("_last"), *_sums(summed))
    day = rows.select(*keys, date_column, *tiebreak, *values).withColumnRenamed(date_column, "_date").join(
        totals.hint("shuffle_hash"),
        [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_date") == F.col("_last")])
    picked = F.max_by(F.struct(*values), F.struct(*tiebreak, *values)).alias("_latest")
    return day.groupBy(*keys, label).agg(
        picked, F.any_value("_last").alias("_last"), *[F.any_value(s).alias(s) for s in summed]).select(
        *keys, label, "_last", *[F.col(f"_latest.{v}").alias(v) for v in values], *summed)


def latest_row(table: DataFrame, keys: Sequence[str], values: Sequence[str],
               date_column: str = "report_date", tiebreak: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """The latest day's values per keys and calendar month ('yyyy-MM')."""
    found = last_day(table, keys, month_label(F.col(date_column)), "month", values, date_column, tiebreak)
    return found.select(*keys, "month", F.col("_last").alias(date_column), *values)


def latest_plus_sums(table: DataFrame, sids: DataFrame, keys: Sequence[str],
                     latest: Sequence[str], summed: Sequence[str],
                     date_column: str, start_date: str, end_date: str,
                     tiebreak: Sequence[str] = ("loaded_at",),
                     label: str = "report_date") -> DataFrame:
    """Per keys and month: latest-day values next to sums."""
    d = F.col(date_column)
    scoped = scope_to_roster(table, sids).where(
        (d >= F.lit(start_date).cast("date")) & (d <= F.lit(end_date).cast("date")))
    return last_day(scoped, keys, month_period_label(d), label, latest, date_column, tiebreak, summed).drop("_last")
