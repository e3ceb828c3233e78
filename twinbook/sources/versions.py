"""Stored results that are replaced as a whole.

A result is a group of tables with one name.  Each run writes its tables to new
folders first and then adds one row to an index; that row is the switch.  Readers
take the latest indexed version of every name, so they see all of the old result
or all of the new one, also where the new one is empty, and a stopped run changes
nothing.  Earlier versions stay on disk until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

INDEX = "name STRING, number BIGINT, version STRING, schemas MAP<STRING, STRING>"


def index(spark: SparkSession, path: str) -> DataFrame:
    """Every published version under ``path``."""
    try:
        return spark.read.schema(INDEX).parquet(f"{path}/index")
    except AnalysisException:                                  # nothing is published yet
        return spark.createDataFrame([], INDEX)


class Result:
    """A new version of the result ``name`` under ``path``; readers see it once it is published."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark, self.path, self.name = spark, path, name
        self.version = uuid.uuid4().hex
        self.schemas: dict[str, str] = {}

    def write(self, frame: DataFrame, table: str, *partitions: str) -> DataFrame:
        """Write one table of the result and read it back, which also cuts its lineage."""
        folder = f"{self.path}/{table}/version={self.version}"
        frame.write.partitionBy(*partitions).parquet(folder)
        self.schemas[table] = frame.schema.json()
        return self.spark.read.schema(frame.schema).parquet(folder)

    def publish(self) -> None:
        """Let this version replace the one before it."""
        last = index(self.spark, self.path).where(F.col("name") == self.name).agg(F.max("number")).first()[0]
        row = self.name, (last or 0) + 1, self.version, self.schemas
        self.spark.createDataFrame([row], INDEX).coalesce(1).write.mode("append").parquet(f"{self.path}/index")


def current(spark: SparkSession, path: str, table: str, name: str | None = None) -> DataFrame | None:
    """One table of the latest version of ``name``, or of every name together; None if there is none.

    Columns that only some of the results have are null in the others' rows.
    """
    latest = index(spark, path).groupBy("name").agg(
        F.max_by(F.struct("version", "schemas"), F.struct("number", "version")).alias("of"))
    found = latest.where(F.col("name") == name) if name is not None else latest
    parts = []
    for row in found.select("name", "of.*").orderBy("name").collect():
        if table in row.schemas:
            schema = StructType.fromJson(json.loads(row.schemas[table]))
            parts.append(spark.read.schema(schema).parquet(f"{path}/{table}/version={row.version}"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None
