"""A local session for development, and the shared work folder."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  app: str = "twinbook") -> SparkSession:
    """A local session for development, tests and timing runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names, registered with the SparkContext."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables.

    It lives under the cluster's shared ``spark.checkpoint.dir``.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under ``spark.checkpoint.dir`` that a job keeps for one source across runs."""
    return f"{checkpoint_base(spark).rstrip('/')}/{name}-{sha256(source.encode()).hexdigest()[:12]}"
