"""Months and period labels as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinbook.functions.text import strip

# Year-month forms found in tracker cells: 2026-07, 2026/7, 2026.07, 2026年7月.
_YEAR_MONTH = r"([0-9]{4})[-/.年]([0-9]{1,2})"
# The tracker's month heading and the period part of report names: 2026年7月.
_CHINESE_MONTH = r"([0-9]{4})年([0-9]{1,2})月"
# Spreadsheet day serials count days from this date.
_SERIAL_EPOCH = "1899-12-30"


def month_label(d: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def month_period_label(d: Column) -> Column:
    """'YYYY-MM-DD - YYYY-MM-DD': first and last day of the date's month."""
    return F.concat(
        F.date_format(F.trunc(d, "MM"), "yyyy-MM-dd"),
        F.lit(" - "),
        F.date_format(F.last_day(d), "yyyy-MM-dd"),
    )


def _ym(year: Column, month: Column) -> Column:
    return F.concat(year, F.lit("-"), F.lpad(month, 2, "0"))


def month_key_from_cell(cell: Column) -> Column:
    """'yyyy-MM' of a tracker date cell: a day serial, or text with a year-month."""
    s = strip(cell)
    serial = F.date_format(
        F.date_add(F.lit(_SERIAL_EPOCH).cast("date"), s.try_cast("int")), "yyyy-MM")
    y = F.regexp_extract(cell, _YEAR_MONTH, 1)
    m = F.regexp_extract(cell, _YEAR_MONTH, 2)
    return (
        F.when(s.rlike("^[0-9]+$"), serial)
        .when(y != "", _ym(y, m))
    )


def period_from_report_file(path: Column) -> Column:
    """'yyyy-MM' of the first 'YYYY年M月' in a report name, else null."""
    y = F.regexp_extract(path, _CHINESE_MONTH, 1)
    m = F.regexp_extract(path, _CHINESE_MONTH, 2)
    return F.when(y != "", _ym(y, m))


def chinese_month_of(cell: Column) -> Column:
    """'yyyy-MM' of a 'YYYY年N月' heading cell, else null."""
    return period_from_report_file(cell)


def report_period_label(start: Column, end: Column) -> Column:
    """'Y年M月' or 'Y年M月-Y年M月' for two dates; the end may be null.

    Null when there is no start.
    """
    def lab(d: Column) -> Column:
        return F.concat(F.year(d).cast("string"), F.lit("年"),
                        F.month(d).cast("string"), F.lit("月"))
    end_or_start = F.coalesce(end, start)
    return F.when(start.isNull(), F.lit(None).cast("string")).when(
        lab(start) == lab(end_or_start), lab(start)).otherwise(
        F.concat(lab(start), F.lit("-"), lab(end_or_start)))
