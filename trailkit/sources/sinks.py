"""Table sinks: append, checked replace, resumable backfill, spatial clustering, day folders.

Tables are Spark catalog tables stored as Parquet. Nothing here updates rows in place:
changes are written as new tables or whole partitions and swapped in, so a failed job
leaves the previous contents readable.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.operators.segmentation import segment_trips
from trailkit.operators.trips import key_violations, with_bbox

STAGING_SUFFIX = "__staging"
OLD_SUFFIX = "__old"
REPLACED_MARK = "__replaced_"


class KeyCheckError(RuntimeError):
    """Raised when rows would violate a table key; nothing has been replaced."""


class CountCheckError(RuntimeError):
    """Raised when a rewritten table does not hold the expected number of rows."""


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Create ``name`` with ``df``'s columns if absent, then append ``df`` by column name."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        spark.catalog.createTable(name, source="parquet", schema=df.schema)
    df.write.mode("append").format("parquet").saveAsTable(name)
    return spark.table(name)


def replace_checked(df: DataFrame, name: str, keys, problems=("null_key", "duplicate_key")) -> DataFrame:
    """Replace table ``name`` with ``df`` only if ``keys`` are non-NULL and unique.

    ``df`` is first written to a staging table, so it is computed once; the key check
    reads the staging table. On failure nothing is replaced and :class:`KeyCheckError`
    names the first offending keys. Tables change places by rename, so the old or the new
    one is complete whenever the run stops. The old one stays as ``<name>__replaced_<time>``
    until you drop it; if a run stopped between the renames, the next one puts it back first.
    """
    spark = df.sparkSession
    staging = name + STAGING_SUFFIX
    if not table_exists(spark, name):
        database, _, table = name.rpartition(".")
        replaced = [t.name for t in spark.catalog.listTables(database or None) if t.name.startswith(table + REPLACED_MARK)]
        if replaced:
            spark.sql(f"ALTER TABLE {database + '.' if database else ''}{max(replaced)} RENAME TO {name}")
    df.write.mode("overwrite").format("parquet").saveAsTable(staging)
    staged = spark.table(staging)
    bad = key_violations(staged, keys).where(F.col("problem").isin(*problems))
    sample = bad.limit(5).collect()
    if sample:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise KeyCheckError(f"{name}: key check failed, table left unchanged: {sample}")
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}{REPLACED_MARK}{time.time_ns()}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    return spark.table(name)


def backfill_trip_columns(spark: SparkSession, name: str, max_gap_s: float = 300) -> DataFrame:
    """Rewrite stored fixes table ``name`` so that it carries ``group_id`` and ``ident``.

    The widened rows go to a staging table; its row count must equal the source's rows
    with a device and an index, or the job stops and the source stays under its name.
    Only then is the source renamed aside, the staging table renamed in, and the old copy
    dropped. Every step can be re-run: a stopped run is resumed from whichever tables
    exist, and a finished table is left as it is.
    """
    staging, old = name + STAGING_SUFFIX, name + OLD_SUFFIX
    has_new = table_exists(spark, name)
    has_old = table_exists(spark, old)
    if has_new and "group_id" in spark.table(name).columns and "ident" in spark.table(name).columns:
        if has_old:
            _check_counts(spark.table(name), spark.table(old), name)
            spark.sql(f"DROP TABLE {old}")
        return spark.table(name)
    source = old if has_old and not has_new else name
    src = spark.table(source)
    segment_trips(src, max_gap_s).write.mode("overwrite").format("parquet").saveAsTable(staging)
    _check_counts(spark.table(staging), src, name)
    if source == name:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    _check_counts(spark.table(name), spark.table(old), name)
    spark.sql(f"DROP TABLE {old}")
    return spark.table(name)


def _check_counts(new: DataFrame, old: DataFrame, name: str) -> None:
    expected = old.where(F.col("device_id").isNotNull() & F.col("indx").isNotNull()).count()
    got = new.count()
    if got != expected:
        raise CountCheckError(f"{name}: rewritten table has {got} rows, expected {expected}; source kept")


def morton_key(x: str, y: str, x_range=(-180.0, 180.0), y_range=(-90.0, 90.0), bits: int = 16):
    """Z-order (Morton) code interleaving ``bits`` bits of each quantised coordinate."""
    def q(c, lo, hi):
        scaled = (F.col(c) - F.lit(lo)) / F.lit(hi - lo) * F.lit(float((1 << bits) - 1))
        return F.greatest(F.lit(0), F.least(F.lit((1 << bits) - 1), F.floor(scaled))).cast("long")

    qx, qy = q(x, *x_range), q(y, *y_range)
    code = F.lit(0).cast("long")
    for b in range(bits):
        code = code.bitwiseOR(F.shiftleft(F.shiftright(qx, b).bitwiseAND(1), 2 * b))
        code = code.bitwiseOR(F.shiftleft(F.shiftright(qy, b).bitwiseAND(1), 2 * b + 1))
    return code


def cluster_by_bbox(trips: DataFrame, path: str) -> DataFrame:
    """Store trips with bounding-box columns, clustered by the Z-order of the box centre.

    Nearby trips share files and row groups, so the range predicates of a box search
    (:func:`trailkit.operators.trips.bbox_overlaps`) prune most of them by Parquet
    statistics. The line column is kept. Returns the stored table read back.
    """
    boxed = with_bbox(trips).withColumns({
        "_cx": (F.col("min_x") + F.col("max_x")) / 2, "_cy": (F.col("min_y") + F.col("max_y")) / 2,
    })
    keyed = boxed.withColumn("_z", morton_key("_cx", "_cy")).drop("_cx", "_cy")
    (keyed.repartitionByRange(F.col("_z")).sortWithinPartitions("_z").drop("_z")
     .write.mode("overwrite").parquet(path))
    return trips.sparkSession.read.parquet(path)


def store_by_day(df: DataFrame, path: str, ts: str = "datetime") -> DataFrame:
    """Store rows in one folder per calendar day of ``ts`` (zone-less), adding ``day``.

    Written with dynamic partition overwrite, so a re-run replaces exactly the days it
    covers and leaves other days untouched. Returns the stored data read back.
    """
    dated = df.withColumn("day", F.to_date(ts))
    # Range-partition on (day, then the rest of the time) so a busy day is written by
    # many tasks, while each task still writes only one or two day folders.
    (dated.repartitionByRange("day", ts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    schema = dated.schema
    return df.sparkSession.read.schema(schema).parquet(path).select(*dated.columns)
