"""Splitting each device's fixes into trips.

Start flags follow point-index order; trip numbers are running sums of the flags in time
order. The two orders differ on dirty data (late fixes), which is why a fix timed before
every flagged fix of its device gets trip 0, and why fixes with equal times share a trip
and numbers may skip. Both passes are skew-safe (see :mod:`trailkit.operators.sequence`):
no device, however large, is scanned by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.functions.geodesic import geodesic_m
from trailkit.functions.ids import trip_uuid
from trailkit.functions.timefn import seconds_between
from trailkit.operators.sequence import HotKeys, hot_key_stats, with_previous, with_running_sum

DEVICE = "device_id"
# Point-index order within a device, NULLs last; position breaks ties between re-sent rows.
INDEX_ORDER = ("indx", "datetime", "lon", "lat")
TIME_ORDER = ("datetime",)
DEFAULT_MAX_GAP_S = 300


def with_time_gap(points: DataFrame) -> DataFrame:
    """Add ``gap_s``: signed seconds since the device's previous fix in index order.

    ``decimal(18,6)``, exact to the microsecond; NULL on a device's first fix or when
    either time is NULL. Also adds ``prev_datetime`` and ``has_prev``.
    """
    prev = with_previous(points, [DEVICE], INDEX_ORDER, ["datetime"])
    return prev.withColumn("gap_s", seconds_between("prev_datetime", "datetime"))


def with_step_distance(points: DataFrame) -> DataFrame:
    """Add ``dist_m``: WGS84 metres from the device's previous fix in index order.

    NULL on a device's first fix or when either position has a NULL or NaN coordinate.
    """
    prev = with_previous(points, [DEVICE], INDEX_ORDER, ["lon", "lat"])
    return prev.withColumn("dist_m", geodesic_m("prev_lon", "prev_lat", "lon", "lat")).drop(
        "prev_lon", "prev_lat"
    )


def starts_trip(max_gap_s: float, jump: Column | None = None) -> Column:
    """1 if a fix starts a trip, else 0, from ``has_prev``, ``prev_datetime`` and ``datetime``."""
    gap = seconds_between("prev_datetime", "datetime")
    starts = (
        ~F.col("has_prev")
        | F.col("datetime").isNull()
        | F.col("prev_datetime").isNull()
        | (gap > F.lit(max_gap_s))
    )
    if jump is not None:
        starts = starts | F.coalesce(jump, F.lit(False))
    return F.when(starts, 1).otherwise(0)


def flag_trip_starts(points: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S,
                     max_jump_m: float | None = None, stats: HotKeys | None = None) -> DataFrame:
    """Add ``flag`` (int): 1 where a fix starts a new trip, else 0.

    A fix starts a trip if it is its device's first in index order, if its own or the
    previous time is NULL, or if it comes more than ``max_gap_s`` after the previous fix
    (exactly the limit does not split, a negative gap never does). With ``max_jump_m``,
    a geodesic jump over that many metres also splits; an unknown distance does not.
    """
    cols = ["datetime"] + (["lon", "lat"] if max_jump_m is not None else [])
    prev = with_previous(points, [DEVICE], INDEX_ORDER, cols, stats=stats)
    jump = None
    if max_jump_m is not None:
        prev = prev.withColumn("_dist", geodesic_m("prev_lon", "prev_lat", "lon", "lat"))
        jump = F.col("_dist") > F.lit(float(max_jump_m))
    flagged = prev.withColumn("flag", starts_trip(max_gap_s, jump))
    return flagged.drop("prev_datetime", "has_prev", "prev_lon", "prev_lat", "_dist")


# Name of the optional time-range column that segmentation can pass on to trip building.
TIME_CHUNK = "_time_chunk"


def number_trips(flagged: DataFrame, keep_chunk: bool = False, stats: HotKeys | None = None) -> DataFrame:
    """Add ``group_id`` (int): sum of the device's flags at or before each fix's time.

    The frame is RANGE in time order with NULL times last and equal to each other, so
    equal times share a number, numbers may skip, and a fix earlier than every flagged
    fix gets 0.
    """
    summed = with_running_sum(flagged, [DEVICE], TIME_ORDER, "flag", "group_id",
                              keep_chunk=TIME_CHUNK if keep_chunk else None, stats=stats)
    return summed.withColumn("group_id", F.col("group_id").cast("int"))


def segment_trips(points: DataFrame, max_gap_s: float = DEFAULT_MAX_GAP_S,
                  max_jump_m: float | None = None, salt: str | None = None,
                  keep_time_chunk: bool = False, part_rows: int | None = None) -> DataFrame:
    """Label every fix with its device's trip number ``group_id`` and trip id ``ident``.

    Returns the input columns unchanged plus ``group_id`` (int) and ``ident`` (UUID form,
    equal within one (device_id, group_id), different across them). Fixes with a NULL
    device are left out. Fixes with a NULL index take part in numbering (they sort last
    in index order) but are not returned.

    ``keep_time_chunk`` also returns ``_time_chunk``, the time range each fix was numbered
    in; trip building uses it to de-duplicate fixes without another shuffle. ``part_rows`` is
    the most rows of a device that one task should scan (default ``rowsPerGroup``).
    """
    cols = points.columns + ([TIME_CHUNK] if keep_time_chunk else [])
    rows = points.where(F.col(DEVICE).isNotNull())
    # Both passes see the same rows: one table of hot devices serves both.
    stats = hot_key_stats(rows, [DEVICE], ["indx", "datetime"], part_rows)
    numbered = number_trips(flag_trip_starts(rows, max_gap_s, max_jump_m, stats=stats),
                            keep_chunk=keep_time_chunk, stats=stats)
    return (
        numbered.where(F.col("indx").isNotNull())
        .withColumn("ident", trip_uuid(DEVICE, "group_id", salt))
        .select(*cols, "group_id", "ident")
    )


def trip_keys(segmented: DataFrame) -> DataFrame:
    """Distinct ``(device_id, group_id)`` of segmented fixes, each with its ``trip_id``."""
    return (
        segmented.select(DEVICE, "group_id", F.col("ident").alias("trip_id"))
        .groupBy(DEVICE, "group_id")
        .agg(F.min("trip_id").alias("trip_id"))
    )


def attach_groups(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Join separately stored ``(device_id, indx, datetime, group_id)`` labels back onto fixes.

    Equal labels count once, so repeated fixes stay as often as they occur. A NULL time
    matches a NULL time; fixes without a device or an index have no label.
    """
    own = labels.select(F.col(DEVICE).alias("_device"), F.col("indx").alias("_indx"),
                        F.col("datetime").alias("_time"), "group_id").distinct()
    same = ((F.col(DEVICE) == F.col("_device")) & (F.col("indx") == F.col("_indx"))
            & F.col("datetime").eqNullSafe(F.col("_time")))
    return points.join(own, same, "inner").drop("_device", "_indx", "_time")


def attach_trip_ids(points: DataFrame, keys: DataFrame) -> DataFrame:
    """Join trip ids onto labelled fixes by ``(device_id, group_id)``."""
    return points.join(keys.select(DEVICE, "group_id", F.col("trip_id").alias("ident")),
                       [DEVICE, "group_id"], "inner")


def trip_counts_by_gap_limit(points: DataFrame, limits=(60, 120, 300, 600, 1800),
                             min_points: int = 2) -> DataFrame:
    """Trips and fixes in them for several gap limits, from one pass over the fixes.

    Equivalent to segmenting and building trips once per limit: the index-order pass is
    shared, all limits' trip numbers come from one running-sum pass, and fixes are
    counted once per (device_id, datetime) as trip building does.
    """
    from trailkit.operators.sequence import with_running_sums

    rows = points.where(F.col(DEVICE).isNotNull()).select(DEVICE, "indx", "datetime", "lon", "lat")
    stats = hot_key_stats(rows, [DEVICE], ["indx", "datetime"])
    prev = with_previous(rows, [DEVICE], INDEX_ORDER, ["datetime"], stats=stats)
    gap = seconds_between("prev_datetime", "datetime")
    always = ~F.col("has_prev") | F.col("datetime").isNull() | F.col("prev_datetime").isNull()
    flagged = prev.withColumns({f"_f{lim}": F.when(always | (gap > F.lit(lim)), 1).otherwise(0) for lim in limits})
    numbered = with_running_sums(flagged, [DEVICE], TIME_ORDER, {f"_g{lim}": f"_f{lim}" for lim in limits},
                                 stats=stats)
    kept = numbered.where(F.col("indx").isNotNull()).select(DEVICE, "datetime", *[f"_g{lim}" for lim in limits]).distinct()
    stacked = kept.select(DEVICE, F.explode(F.array(*[
        F.struct(F.lit(lim).alias("max_gap_s"), F.col(f"_g{lim}").alias("group_id")) for lim in limits
    ])).alias("t")).select(DEVICE, "t.max_gap_s", "t.group_id")
    trips = stacked.groupBy("max_gap_s", DEVICE, "group_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_points)
    return trips.groupBy("max_gap_s").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("n").cast("bigint").alias("n_points")
    ).select(F.col("max_gap_s").cast("int"), "n_trips", "n_points")
