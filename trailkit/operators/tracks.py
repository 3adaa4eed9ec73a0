"""What tracked objects do: passes in front of a camera, their speeds, and visits of drawn zones.

Trackers use an id again for other objects, so a track is first split into passes. Splitting is an
ordered scan that also divides very long tracks among tasks; all else is grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.functions.polygon import in_ring, ring_edges
from trailkit.functions.timefn import seconds_between
from trailkit.operators.camera import CAM, ortho_to_world
from trailkit.operators.common import join_dimension
from trailkit.operators.sequence import hot_key_stats, with_previous, with_running_sum

TRACK = [CAM, "track_id"]
PASS = [*TRACK, "pass_no"]
#: Cameras whose zones are sent to every task; more are joined by shuffle.
ZONE_CAMERAS = 20_000


def split_passes(detections: DataFrame, max_gap_s: float = 300) -> DataFrame:
    """Number each track's passes: ``pass_no`` grows by one after a silence of over ``max_gap_s``.

    Detections are taken by time, then id. Those without a track are left out.
    """
    rows = detections.where(F.col("track_id").isNotNull())
    order = ["frame_ts", "detection_id"]
    stats = hot_key_stats(rows, TRACK, order)
    ordered = with_previous(rows, TRACK, order, ["frame_ts"], keep_chunk=True, stats=stats)
    starts = ~F.col("has_prev") | (seconds_between("prev_frame_ts", "frame_ts") > F.lit(max_gap_s))
    flagged = ordered.withColumn("_start", F.when(starts, 1).otherwise(0)).drop("prev_frame_ts", "has_prev")
    return with_running_sum(flagged, TRACK, order, "_start", "pass_no", stats=stats).drop("_start")


def speed_profile(located: DataFrame) -> DataFrame:
    """Median and 85th percentile speed of passes per camera and hour.

    ``located`` are detections with ``easting`` and ``northing``; rows without are left out. A pass's speed is
    the straight line from its first to its last position over the time between them, which the jitter of
    single marks hardly touches. Quantiles are interpolated linearly. Passes of no duration are left out.
    """
    known = located.where(F.col("easting").isNotNull() & F.col("northing").isNotNull())
    place = F.struct("frame_ts", "detection_id", "easting", "northing")
    passes = split_passes(known).groupBy(*PASS).agg(F.min(place).alias("a"), F.max(place).alias("b"))
    metres = F.hypot(F.col("b.easting") - F.col("a.easting"), F.col("b.northing") - F.col("a.northing"))
    seconds = seconds_between("a.frame_ts", "b.frame_ts").cast("double")
    speeds = passes.where(seconds > 0).select(CAM, F.date_trunc("hour", "a.frame_ts").cast("timestamp_ntz").alias("hour"),
                                              (metres / seconds * 3.6).alias("kmh"))
    found = speeds.groupBy(CAM, "hour").agg(F.count("*").alias("n_passes"), F.percentile("kmh", [0.5, 0.85]).alias("q"))
    return found.select(CAM, "hour", "n_passes", F.col("q")[0].alias("median_kmh"), F.col("q")[1].alias("p85_kmh"))


def camera_zones(shapes: DataFrame, extents: DataFrame) -> DataFrame:
    """One row per camera with its ``zones``: shape id, edges, and whether they are in video pixels.

    Shapes drawn on an orthophoto are placed on the map. Rings with a NULL in them are left out.
    """
    placed = ortho_to_world(shapes, extents).select("shape_id", CAM, F.lit(False).alias("in_frame"), "ring")
    drawn = shapes.where(F.col("space").isin("frame", "map")).select("shape_id", CAM, (F.col("space") == "frame").alias("in_frame"), "ring")
    zones = drawn.unionAll(placed).withColumn("edges", ring_edges(F.col("ring"))).where(F.col("edges").isNotNull())
    return zones.groupBy(CAM).agg(F.collect_list(F.struct("shape_id", "in_frame", "edges")).alias("zones"))


def zone_visits(located: DataFrame, zones: DataFrame) -> DataFrame:
    """When was each tracked object inside each zone of its camera?

    ``located`` are detections with pixel and map positions (either may be NULL), ``zones`` what
    :func:`camera_zones` returns. One row for each zone and pass with a detection inside: the pass's start and
    most frequent class (the first in code-point order among equals), first and last time inside, and number of
    detections inside. Leaving and returning within a pass is one visit.

    A detection is compared with its own camera's zones and goes on as one row for itself and one for each zone
    that holds it.
    """
    tagged = join_dimension(split_passes(located), zones, CAM, "left", max_rows=ZONE_CAMERAS)

    def holds(zone):
        x, y = (F.when(zone["in_frame"], F.col(a)).otherwise(F.col(b)) for a, b in (("px", "easting"), ("py", "northing")))
        return in_ring(x, y, zone["edges"])

    inside = F.transform(F.filter(F.coalesce("zones", F.array()), holds), lambda zone: zone["shape_id"])
    rows = tagged.select(*PASS, "object_class", "frame_ts", F.explode(F.concat(F.array(F.lit(None).cast("long")), inside)).alias("shape_id"))
    counted = rows.groupBy(*PASS, "object_class", "shape_id").agg(
        F.count("*").alias("n"), F.min("frame_ts").alias("first"), F.max("frame_ts").alias("last")).checkpoint()
    passes = counted.where(F.col("shape_id").isNull()).groupBy(*PASS).agg(
        F.min("first").alias("pass_start"), F.min(F.struct((-F.col("n")).alias("n"), "object_class"))["object_class"].alias("object_class"))
    visits = counted.where(F.col("shape_id").isNotNull()).groupBy("shape_id", *PASS).agg(
        F.min("first").alias("enter_ts"), F.max("last").alias("exit_ts"), F.sum("n").alias("n_inside"))
    return visits.join(passes, PASS).select(
        "shape_id", *TRACK, "pass_start", "object_class", "enter_ts", "exit_ts", "n_inside")


def turning_counts(visits: DataFrame) -> DataFrame:
    """Passes per camera, hour, first and last zone and class, from :func:`zone_visits`.

    The first zone is the one entered first, the last one the one left last; among equal times the lowest
    shape id counts. An object seen in one zone only goes from it to itself.
    """
    origin = F.min(F.struct("enter_ts", "shape_id"))["shape_id"]
    target = -F.max(F.struct("exit_ts", (-F.col("shape_id")).alias("id")))["id"]
    passes = visits.groupBy(*TRACK, "pass_start").agg(
        origin.alias("from_shape_id"), target.alias("to_shape_id"), F.min("object_class").alias("object_class"))
    hour = F.date_trunc("hour", "pass_start").cast("timestamp_ntz").alias("hour")
    return passes.groupBy(CAM, hour, "from_shape_id", "to_shape_id", "object_class").agg(F.count("*").alias("n_passes"))
