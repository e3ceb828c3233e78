"""Picking up newly arrived response files exactly once, then landing them.

Response files arrive over time in a folder.  A Structured Streaming query with
an ``availableNow`` trigger copies every file it has not seen into a raw table;
its checkpoint remembers which files were taken, so a stopped run resumes
without taking a file twice.  The raw table is then landed by
``land_responses``, which skips calls already landed.  Both steps may be
rerun at any time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from twinbook.sources.landing import land_responses


def stream_raw_responses(spark: SparkSession, source_dir: str, raw_dir: str,
                         checkpoint_dir: str, schema: StructType) -> None:
    """Copy response files not yet taken from ``source_dir`` into ``raw_dir``."""
    query = (
        spark.readStream.schema(schema).parquet(source_dir)
        .writeStream.format("parquet")
        .option("path", raw_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def land_new_responses(spark: SparkSession, source_dir: str, landing_dir: str,
                       schema: StructType) -> None:
    """Take new response files and land their records under ``landing_dir``."""
    raw_dir = f"{landing_dir}/raw"
    stream_raw_responses(spark, source_dir, raw_dir, f"{landing_dir}/_raw_checkpoint", schema)
    land_responses(spark.read.parquet(raw_dir), landing_dir)
