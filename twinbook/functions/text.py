"""Text and number normalisation as Column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Exact type every compared metric is converted to.
EXACT = "decimal(38,12)"

# Spark's trim() only removes ASCII spaces; Unicode-aware \s also covers tabs,
# line breaks and U+3000 (ideographic space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"
# Line breaks recognised when a cell or body is split into lines.
_LINE_BREAKS = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"
# An optionally signed decimal numeral with an optional exponent.
_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return c.isNull() | (strip(c) == "")


def norm_key(c: Column) -> Column:
    """Lower-case and drop every white space character, for matching names."""
    return F.lower(F.regexp_replace(c, _ANY_SPACE, ""))


def line_split(c: Column) -> Column:
    """Split text into lines on any line break."""
    return F.split(c, _LINE_BREAKS)


def is_numeral(c: Column) -> Column:
    """Whether text, without outer white space, is a plain numeral."""
    return strip(c).rlike(_NUMERAL)


def to_exact(c: Column, dtype: str = EXACT) -> Column:
    """Text to an exact decimal; anything that is not a plain numeral is null.

    ``' 1.20 '`` and ``'1e3'`` convert; ``'--'``, ``''``, ``'1,234.50'`` and
    ``'7%'`` do not.
    """
    s = strip(c.cast("string"))
    return F.when(s.rlike(_NUMERAL), s.try_cast(dtype))


def exact(df: DataFrame, name: str, dtype: str = EXACT) -> Column:
    """The column ``name`` of ``df`` as an exact decimal, whatever its type."""
    field = df.schema[name]
    if isinstance(field.dataType, StringType):
        return to_exact(F.col(name), dtype)
    if isinstance(field.dataType, NumericType):
        return F.col(name).try_cast(dtype)
    return to_exact(F.col(name).cast("string"), dtype)
