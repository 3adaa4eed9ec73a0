"""Keeping per-device results current as later batches of fixes arrive.

Trip numbers are running sums over a device's whole history, so a late fix can split,
merge or renumber any of that device's trips. A batch therefore recomputes its *touched
devices* from all their stored fixes, and leaves every other device alone:

- Fixes are stored partitioned by ``(bucket, batch)``, where ``bucket`` hashes the
  device id. Writing a batch overwrites exactly its own partitions, so re-running a
  batch (after a failure or a stream restart) never stores a row twice.
- Each derived table (labelled fixes, sessions) is stored partitioned by
  ``bucket``. For every bucket the batch touched, the new contents are the old rows of
  untouched devices plus the recomputed rows of touched devices; they are staged, then
  swapped in with dynamic partition overwrite. A placeholder row with a NULL device keeps
  a bucket that became empty from keeping stale rows; readers drop it.

Everything is deterministic, so a re-run of the same batch leaves the stores unchanged.
Cost per batch is proportional to the touched buckets, not to the whole history. The trips
table itself is kept by :mod:`trailkit.plans.trip_store`, which touches days, not devices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit import schemas
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType
from trailkit.operators import segmentation, sessions
from trailkit.operators.common import BROADCAST_MAX_ROWS
from trailkit.operators.sequence import rows_per_group

DEFAULT_BUCKETS = 64
FIXES = "fixes"
# Parts of busy devices are smaller by this factor where labels are numbered and stored in one go.
FINER_PARTS = 4


def device_bucket(n: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64("device_id"), F.lit(n)).cast("int")


def _dynamic_overwrite(df: DataFrame, path: str, *partition_cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the store does not exist before its first batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _looked_up(devices: DataFrame) -> DataFrame:
    """Distinct ``devices`` as the side of a join that tasks keep in memory.

    The fixes or labels on the other side then stream past it. A sort merge join would sort
    them by device first, and hold every row of a device that many tasks should share.
    """
    devices = devices.checkpoint()
    return F.broadcast(devices) if devices.count() <= BROADCAST_MAX_ROWS else devices.hint("shuffle_hash")


def _extend(schema, *fields):
    """A copy of ``schema`` with ``(name, type)`` fields appended (StructType.add mutates)."""
    out = schemas.StructType(list(schema.fields))
    for name, typ in fields:
        out = out.add(name, typ)
    return out


def fixes_store_schema():
    return _extend(schemas.FIXES, ("bucket", IntegerType()), ("batch", StringType()))


def stored_fixes(spark: SparkSession, root: str) -> DataFrame:
    """All stored fixes (without the storage columns)."""
    return _read(spark, f"{root}/{FIXES}", fixes_store_schema()).select(*schemas.FIX_COLUMNS)


def build_segmented(fixes: DataFrame) -> DataFrame:
    """Labelled fixes with deterministic trip ids (no salt), for incremental refreshes.

    A task sorts whole fixes by index, by time and then by bucket to store them, and holds
    them each time. Busy devices are therefore split into smaller parts than for a scan alone.
    """
    return segmentation.segment_trips(fixes, part_rows=max(1, rows_per_group(fixes) // FINER_PARTS))


def build_sessions(fixes: DataFrame) -> DataFrame:
    return sessions.session_window_trips(fixes)


# Derived tables a refresh can maintain: name -> (builder over a device's fixes, schema).
DERIVED: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "segmented": build_segmented,
    "sessions": build_sessions,
}


def read_derived(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A maintained table without its storage column and bucket placeholders."""
    df = _read(spark, f"{root}/{name}", _extend(schema, ("bucket", IntegerType())))
    return df.where(F.col("device_id").isNotNull()).drop("bucket")


def apply_batch(spark: SparkSession, root: str, new_fixes: DataFrame, batch_id: str,
                outputs: Mapping[str, object], buckets: int = DEFAULT_BUCKETS) -> None:
    """Store one batch of fixes and refresh the derived tables named in ``outputs``.

    ``outputs`` maps a name of :data:`DERIVED` to the schema of its rows. Re-applying
    the same ``batch_id`` with the same rows leaves every store unchanged.
    """
    batch = new_fixes.select(*schemas.FIX_COLUMNS).withColumns(
        {"bucket": device_bucket(buckets), "batch": F.lit(str(batch_id))})
    _dynamic_overwrite(batch, f"{root}/{FIXES}", "bucket", "batch")

    stored = _read(spark, f"{root}/{FIXES}", fixes_store_schema())
    mine = stored.where(F.col("batch") == str(batch_id))
    touched_devices = _looked_up(mine.where(F.col("device_id").isNotNull()).select("device_id").distinct())
    # At most ``buckets`` small integers: the partitions this batch can change.
    touched_buckets = sorted(r[0] for r in mine.select("bucket").distinct().collect())
    if not touched_buckets:
        return
    history = stored.where(F.col("bucket").isin(touched_buckets)).join(touched_devices, "device_id", "left_semi")
    history = history.select(*schemas.FIX_COLUMNS)

    for name, schema in outputs.items():
        fresh = DERIVED[name](history).withColumn("bucket", device_bucket(buckets))
        old = _read(spark, f"{root}/{name}", _extend(schema, ("bucket", IntegerType()))).where(
            F.col("bucket").isin(touched_buckets) & F.col("device_id").isNotNull())
        kept = old.join(touched_devices, "device_id", "left_anti")
        placeholders = spark.range(buckets).where(F.col("id").isin(touched_buckets)).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
            F.col("id").cast("int").alias("bucket"))
        new_rows = fresh.select(*schema.fieldNames(), "bucket").unionByName(placeholders)
        if kept.isEmpty():
            # Every stored device of these buckets was recomputed: nothing to carry over,
            # so the new rows go straight in (the write does not read the store).
            _dynamic_overwrite(new_rows, f"{root}/{name}", "bucket")
            continue
        staged_path = f"{root}/_staging/{name}/batch={batch_id}"
        kept.unionByName(new_rows).write.mode("overwrite").parquet(staged_path)
        _dynamic_overwrite(spark.read.parquet(staged_path), f"{root}/{name}", "bucket")


SEGMENTED_SCHEMA = _extend(schemas.FIXES, ("group_id", IntegerType()), ("ident", StringType()))
SESSIONS_SCHEMA = (
    schemas.StructType()
    .add("device_id", StringType()).add("session_start", TimestampNTZType())
    .add("session_end", TimestampNTZType()).add("n_fixes", LongType())
)
