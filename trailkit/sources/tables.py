"""Reading input tables and choosing where jobs store their outputs.

Input tables live in one folder as ``<name>.parquet`` and are read with explicit schemas
so that drifted files fail fast instead of changing types. Jobs store their outputs under
the session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster names
shared storage that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, with ``schema`` applied when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session names none."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that all executors share"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def job_database(spark: SparkSession, job: str) -> str:
    """Create a catalog database stored in a new shared folder; return its name."""
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    location = job_dir(spark, job)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
