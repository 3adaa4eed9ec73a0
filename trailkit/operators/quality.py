"""Checks and reports on raw fixes: bad rows, repeats and arrival delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.functions.timefn import seconds_between

REASON_MISSING_KEY = "missing_key"
REASON_LONG_DEVICE = "device_id_too_long"
REASON_HALF_POSITION = "half_position"
REASON_OUT_OF_RANGE = "position_out_of_range"


def fix_problem() -> Column:
    """Why a raw fix is unusable, or NULL for a good fix.

    Both coordinates NULL is a good fix without a position. NaN counts as out of range.
    """
    lon, lat = F.col("lon"), F.col("lat")
    return (
        F.when(F.col("indx").isNull() | F.col("device_id").isNull() | F.col("datetime").isNull(),
               REASON_MISSING_KEY)
        .when(F.length("device_id") > schemas.MAX_DEVICE_ID_CHARS, REASON_LONG_DEVICE)
        .when(lon.isNull() != lat.isNull(), REASON_HALF_POSITION)
        .when((lon.isNotNull() & ~((lon >= -180) & (lon <= 180)))
              | (lat.isNotNull() & ~((lat >= -90) & (lat <= 90))), REASON_OUT_OF_RANGE)
    )


def split_fixes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: distinct good fixes, and distinct bad fixes with a ``reason``.

    Distinct is a grouped aggregation with map-side combining, so heavily repeated rows
    are collapsed before the shuffle.
    """
    tagged = raw.select(*schemas.FIX_COLUMNS).withColumn("reason", fix_problem())
    good = tagged.where(F.col("reason").isNull()).select(*schemas.FIX_COLUMNS).distinct()
    bad = tagged.where(F.col("reason").isNotNull()).distinct()
    return good, bad


def duplicate_fix_report(fixes: DataFrame) -> DataFrame:
    """Per device (NULL is one group): rows, distinct rows, distinct times, NULL times."""
    per_row = fixes.groupBy(*schemas.FIX_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("device_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("datetime").alias("n_distinct_times"),
        F.sum(F.when(F.col("datetime").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("n_null_time"),
    )


def late_fix_report(fixes: DataFrame, late_after_s: float = 600) -> DataFrame:
    """Per device: rows, rows arriving over ``late_after_s`` late, rows arriving early, worst delay."""
    delay = seconds_between("datetime", "recv_time")
    return (
        fixes.where(F.col("device_id").isNotNull() & F.col("datetime").isNotNull())
        .select("device_id", delay.alias("delay"))
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > F.lit(late_after_s), 1)).alias("n_late"),
            F.count(F.when(F.col("delay") < 0, 1)).alias("n_early"),
            F.max("delay").cast("decimal(18,6)").alias("max_delay_s"),
        )
    )


def hourly_fix_counts(fixes: DataFrame) -> DataFrame:
    """Fixes and distinct reporting devices per hour of fix time."""
    return (
        fixes.where(F.col("datetime").isNotNull())
        .select(F.date_trunc("hour", "datetime").alias("hour"), "device_id")
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("device_id").alias("n_devices"))
    )


def device_daily_coverage(fixes: DataFrame) -> DataFrame:
    """Per device and fix day: first and last fix, hours with fixes, and data quality shares.

    Counts every row (copies too) with a device and a time; ``share_no_position`` is the
    share of rows without a usable position (NULL or NaN coordinate), ``share_late`` the
    share received more than 600 s after the fix.
    """
    rows = fixes.where(F.col("device_id").isNotNull() & F.col("datetime").isNotNull())
    no_pos = F.col("lon").isNull() | F.col("lat").isNull() | F.isnan("lon") | F.isnan("lat")
    late = seconds_between("datetime", "recv_time") > F.lit(600)
    return rows.groupBy("device_id", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("datetime").alias("first_fix"),
        F.max("datetime").alias("last_fix"),
        F.count_distinct(F.hour("datetime")).alias("n_hours"),
        (F.count(F.when(no_pos, 1)) / F.count(F.lit(1))).alias("share_no_position"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("share_late"),
    )
