"""Cleaning rules for decoded tool records, each a plain column expression.

Every rule takes a DataFrame with the record's fields as text columns and
returns a DataFrame; rules never rewrite values they keep.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinbook.functions.text import blank, strip


def filter_category(df: DataFrame, column: str = "sponsored_type",
                    value: str = "sp") -> DataFrame:
    """Keep rows whose category, trimmed and lower-cased, equals ``value``."""
    return df.where(F.lower(strip(F.col(column))) == value)


def fallback_column(df: DataFrame, target: str = "target_id", source: str = "keyword_id",
                    flag: str | None = "from_keyword") -> DataFrame:
    """A null or '' ``target`` takes ``source``; no trimming."""
    use = F.col(target).isNull() | (F.col(target) == "")
    cols = {target: F.when(use, F.col(source)).otherwise(F.col(target))}
    if flag:
        cols[flag] = use
    return df.withColumns(cols)


def drop_total_rows(df: DataFrame, column: str = "profile_id") -> DataFrame:
    """Drop grand-total rows: the id column is null or blank."""
    return df.where(~blank(F.col(column)))


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null, blank or the placeholder '-'."""
    cond = F.lit(True)
    for k in keys:
        s = strip(F.col(k))
        cond = cond & s.isNotNull() & ~s.isin("", "-")
    return df.where(cond)


def _only_value(values: Column) -> Column:
    distinct = F.array_distinct(F.filter(values, lambda x: x.isNotNull()))
    return F.when(F.size(distinct) == 1, F.try_element_at(distinct, F.lit(1)))


def resolve_nested_key(df: DataFrame, key: str = "asin") -> DataFrame:
    """Resolve ``sid`` from the record or its nested shop lists.

    Steps, first with exactly one distinct value wins: the record's own sid; the
    sids of ``asins`` entries for the record's asin; the values of ``sids`` (a
    scalar counts as one); the sids of ``parent_asins`` entries whose
    parent_asin is the record's asin.  Unresolved rows are dropped.  Adds
    ``sid_source``.  Expects ``sid``, ``sids``, ``asins``, ``parent_asins`` as
    JSON text columns.
    """
    own = F.when(~blank(F.col("sid")), F.col("sid"))
    asins = F.from_json(F.col("asins"), "array<struct<asin:string,sid:string>>")
    by_asin = _only_value(F.transform(
        F.filter(asins, lambda e: e["asin"] == F.col(key)), lambda e: e["sid"]))
    sids_list = F.from_json(F.col("sids"), "array<string>")
    sids_vals = F.when(F.col("sids").startswith("["), sids_list).otherwise(F.array(F.col("sids")))
    by_sids = _only_value(sids_vals)
    parents = F.from_json(F.col("parent_asins"), "array<struct<parent_asin:string,sid:string>>")
    by_parent = _only_value(F.transform(
        F.filter(parents, lambda e: e["parent_asin"] == F.col(key)), lambda e: e["sid"]))
    steps = [("own", own), ("asins", by_asin), ("sids", by_sids), ("parent_asins", by_parent)]
    sid = F.coalesce(*[s for _, s in steps])
    source = F.coalesce(*[F.when(s.isNotNull(), F.lit(n)) for n, s in steps])
    return df.withColumns({"sid": sid, "sid_source": source}).where(F.col("sid").isNotNull())


def constant_dimensions(df: DataFrame, arguments: str = "arguments",
                        columns: Sequence[str] = ("report_date",)) -> DataFrame:
    """Give rows the named arguments of their request as dimensions.

    A record's own non-null value is kept.  A ``date`` or ``report_date`` that
    the request does not name is its ``report_date``, else 'start_date - end_date'.
    """
    def argument(name: str) -> Column:
        return F.get_json_object(F.col(arguments), f"$['{name}']")

    period = F.coalesce(argument("report_date"), F.concat(argument("start_date"), F.lit(" - "), argument("end_date")))
    return df.withColumns({c: F.coalesce(
        *([F.col(c)] if c in df.columns else []), argument(c), *([period] if c in ("date", "report_date") else []))
        for c in columns})


# ---------------------------------------------------------------- custom cleaners

Cleaner = Callable[[DataFrame], DataFrame]
_REGISTRY: dict[str, Cleaner] = {}


def cleaner_key(tool_name: str, table_name: str) -> str:
    return f"{tool_name}__{table_name}"


def register_cleaner(tool_name: str, table_name: str, cleaner: Cleaner) -> None:
    """Register a table cleaner for one (tool, table) case; it replaces the default."""
    _REGISTRY[cleaner_key(tool_name, table_name)] = cleaner


def unregister_cleaner(tool_name: str, table_name: str) -> None:
    _REGISTRY.pop(cleaner_key(tool_name, table_name), None)


def get_cleaner(tool_name: str, table_name: str) -> Cleaner | None:
    return _REGISTRY.get(cleaner_key(tool_name, table_name))


def apply_cleaner(tool: DataFrame, db: DataFrame, tool_name: str, table_name: str,
                  default: Cleaner | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the registered cleaner (else ``default``) on **both** sides of a case."""
    fn = get_cleaner(tool_name, table_name) or default
    if fn is None:
        return tool, db
    return tool.transform(fn), db.transform(fn)
