"""Sessions by time alone: a new session after a silence longer than the gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.functions.timefn import seconds_between
from trailkit.operators.sequence import hot_key_stats, with_previous, with_running_sum

DEFAULT_GAP_S = 300


def session_ids(fixes: DataFrame, gap_s: float = DEFAULT_GAP_S) -> DataFrame:
    """Add ``session_no`` per device: running count of silences over ``gap_s`` seconds.

    Only fixes with a device and a time take part. Point index plays no part; exactly
    ``gap_s`` apart stays in the session.
    """
    rows = fixes.where(F.col("device_id").isNotNull() & F.col("datetime").isNotNull()).select(
        "device_id", "datetime")
    # Both scans are in time order, so the running sum reuses the lag scan's partitioning.
    stats = hot_key_stats(rows, ["device_id"], ["datetime"])
    prev = with_previous(rows, ["device_id"], ["datetime"], ["datetime"], keep_chunk=True, stats=stats)
    flagged = prev.withColumn(
        "_start",
        F.when(~F.col("has_prev") | (seconds_between("prev_datetime", "datetime") > F.lit(gap_s)), 1).otherwise(0),
    )
    return with_running_sum(flagged, ["device_id"], ["datetime"], "_start", "session_no", stats=stats)


def session_window_trips(fixes: DataFrame, gap_s: float = DEFAULT_GAP_S) -> DataFrame:
    """One row per session: device, first and last time, number of fixes (copies count)."""
    return session_ids(fixes, gap_s).groupBy("device_id", "session_no").agg(
        F.min("datetime").alias("session_start"),
        F.max("datetime").alias("session_end"),
        F.count(F.lit(1)).alias("n_fixes"),
    ).drop("session_no")
