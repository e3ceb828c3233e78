"""Cases that a caller defines: any tool report against any warehouse table.

A ``UserCase`` names the two tables, how each side's keys are read, the metric
pairs with the grain each is compared at, and a cleaner.  ``runner.run_case``
runs it like the shipped cases and writes the same reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinbook.operators import clean, scope
from twinbook.operators.compare import Grain
from twinbook.plans import cases as C
from twinbook.sources import roster
from twinbook.sources.tables import Tables


@dataclass(frozen=True)
class UserCase:
    """One case of a caller.

    ``tool_keys`` and ``db_keys`` give each key as a SQL expression over the
    record's fields (as text) and over the warehouse row.  ``tool_fields`` are
    the record fields that ``tool_keys`` uses.  ``cleaner`` takes either side,
    with its keys and metrics, and is the only cleaning there is.  ``scope_keys``
    restricts the warehouse to the keys that the tool reported, at every grain.
    Arguments of the request that ``tool_arguments`` names can be used like fields.
    """
    tool_name: str
    table: str
    tool_fields: tuple[str, ...]
    tool_keys: dict[str, str]
    db_keys: dict[str, str]
    grains: tuple[Grain, ...]
    cleaner: Callable[[DataFrame], DataFrame]
    date_column: str
    start: str = C.START_DATE
    end: str = C.END_DATE
    tolerance: float = C.TOLERANCE
    scope_keys: tuple[str, ...] = ()
    tool_arguments: tuple[str, ...] = ()

    @property
    def pairs(self) -> tuple[tuple[str, str], ...]:
        return tuple(p for grain in self.grains for p in grain.pairs)

    @property
    def spec(self) -> C.CaseSpec:
        """The case as the reports name it."""
        return C.CaseSpec(f"{self.tool_name} vs wh.{self.table}", self.tool_name, self.table,
                          tuple(self.tool_keys), self.pairs, self.tolerance)

    def sides(self, t: Tables) -> C.CaseSides:
        """Both sides, cleaned: batches without a timeout, and roster shops within the dates."""
        fields = dict.fromkeys([*self.tool_fields, *(tool for tool, _ in self.pairs)])
        records = clean.constant_dimensions(C.tool_records(t, self.tool_name, list(fields)),
                                            columns=self.tool_arguments)
        tool = records.select(
            *[F.expr(e).alias(k) for k, e in self.tool_keys.items()], *[tool for tool, _ in self.pairs])
        rows = scope.scope_to_roster(getattr(t, self.table), C.sids(t, roster.TEXT_TOOL)).where(
            F.col(self.date_column).between(F.lit(self.start).cast("date"), F.lit(self.end).cast("date")))
        db = rows.select(*[F.expr(e).alias(k) for k, e in self.db_keys.items()], *[db for _, db in self.pairs])
        return C.CaseSides(self.spec, self.cleaner(tool), self.cleaner(db), grains=self.grains,
                           scope_keys=self.scope_keys or None)
