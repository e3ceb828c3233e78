"""Per key and metric verdicts: presence, exact difference, pass flag, rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinbook.functions.text import EXACT


def presence(has_tool: Column, has_db: Column) -> Column:
    """'both', 'tool_only' or 'db_only' from the two side flags."""
    return (
        F.when(has_tool & has_db, F.lit("both"))
        .when(has_tool, F.lit("tool_only"))
        .otherwise(F.lit("db_only"))
    )


def abs_diff(tool_value: Column, db_value: Column) -> Column:
    """|tool - db| computed exactly; null unless both values are present.

    Both operands are narrowed to DECIMAL(37,12) so that the subtraction keeps
    all twelve fraction digits, then widened back to DECIMAL(38,12).
    """
    t = tool_value.try_cast("decimal(37,12)")
    d = db_value.try_cast("decimal(37,12)")
    return F.abs(t - d).try_cast(EXACT)


def tolerance_passed(pres: Column, tool_value: Column, db_value: Column,
                     diff: Column, tolerance: float | str) -> Column:
    """Pass when the key is on both sides and the values agree within tolerance.

    Two null values agree.  The result is never null.
    """
    tol = F.lit(str(tolerance)).cast(EXACT)
    ok = (diff <= tol) | (tool_value.isNull() & db_value.isNull())
    return F.coalesce((pres == "both") & ok, F.lit(False))


def diff_rate(tool_value: Column, db_value: Column, diff: Column) -> Column:
    """Relative difference diff / |db| in double, uncapped.

    Null when each side is null or zero; 1.0 when it cannot be computed.
    """
    t_empty = tool_value.isNull() | (tool_value == 0)
    d_empty = db_value.isNull() | (db_value == 0)
    rate = diff.cast("double") / F.abs(db_value.cast("double"))
    computable = diff.isNotNull() & db_value.isNotNull() & (db_value != 0)
    return F.when(t_empty & d_empty, F.lit(None).cast("double")).when(
        computable, rate).otherwise(F.lit(1.0))


def exception_flag(rate: Column, threshold: float = 0.001) -> Column:
    """True when the rate exceeds the threshold strictly; null rates are not."""
    return F.coalesce(rate > F.lit(threshold), F.lit(False))
