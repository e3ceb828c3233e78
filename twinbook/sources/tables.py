"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._derived: dict = {}
        self._decoded: dict[str | None, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def use_decoded(self, decoded: DataFrame, tool_name: str | None = None) -> "Tables":
        """Read records of one tool, or of all, from calls decoded and stored once,
        instead of decoding ``tool_responses`` again in every job."""
        self._decoded[tool_name] = decoded
        self._derived.clear()
        return self

    def decoded_calls(self, tool_name: str) -> DataFrame | None:
        """The stored decoded calls of a tool; None if they are not stored."""
        found = self._decoded.get(tool_name, self._decoded.get(None))
        return found if found is None else found.where(F.col("tool_name") == tool_name)

    def replacing(self, **tables: DataFrame) -> "Tables":
        """The same tables with some of them replaced; calls stored so far are shared."""
        other = Tables(self.spark, self.base_dir)
        other._decoded = dict(self._decoded)
        vars(other).update({k: v for k, v in vars(self).items() if isinstance(v, DataFrame)} | tables)
        return other

    def derived(self, key, build):
        """A DataFrame derived from these tables, built once per key.

        Reusing the same plan object lets Spark share identical sub-plans
        (exchange reuse) instead of planning them again.
        """
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]
