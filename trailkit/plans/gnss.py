"""GNSS jobs: checking, segmenting and summarising position fixes into trips."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.functions.timefn import epoch_seconds
from trailkit.operators import approx, positions, quality, segmentation, sessions, trips
from trailkit.sources import sinks
from trailkit.sources.fixes import for_devices, read_fixes
from trailkit.sources.tables import job_database, job_dir

POINT = ["indx", "device_id", "datetime"]
# The example devices of the point extract: the busiest logger under its two spellings.
EXAMPLE_DEVICES = ("TRK00000000004417", "trk00000000004417")
# Example search rectangle in degrees (min lon, min lat, max lon, max lat).
EXAMPLE_BOX = (10.0, 56.0, 10.5, 56.3)


def _segmented(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    return segmentation.segment_trips(read_fixes(spark, source_dir), **kw)


def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.build_trips(_segmented(spark, source_dir, keep_time_chunk=True))


# --- checked input -------------------------------------------------------------------

def ingest_gnss_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the distinct good fixes as a typed table and the bad ones in quarantine.

    Writes tables ``fixes``, ``fixes_quarantine`` (with ``reason``) and ``ingest_report``
    (rows read, kept, quarantined and dropped as copies); returns the stored fixes.
    """
    db = job_database(spark, "ingest")
    raw = read_fixes(spark, source_dir)
    good, bad = quality.split_fixes(raw)
    good.write.format("parquet").saveAsTable(f"{db}.fixes")
    bad.write.format("parquet").saveAsTable(f"{db}.fixes_quarantine")
    stored, quarantined = spark.table(f"{db}.fixes"), spark.table(f"{db}.fixes_quarantine")
    report = raw.agg(F.count(F.lit(1)).alias("n_read")).select(
        "n_read",
        stored.select(F.count(F.lit(1))).scalar().alias("n_kept"),
        quarantined.select(F.count(F.lit(1))).scalar().alias("n_quarantined"),
    ).withColumn("n_dropped_copies", F.col("n_read") - F.col("n_kept") - F.col("n_quarantined"))
    report.write.format("parquet").saveAsTable(f"{db}.ingest_report")
    return stored


def partition_fixes_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the checked fixes in one folder per fix day; return them read back."""
    good, _ = quality.split_fixes(read_fixes(spark, source_dir))
    return sinks.store_by_day(good, job_dir(spark, "fixes_by_day"))


def preview_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any one row of the fixes table."""
    return read_fixes(spark, source_dir).limit(1)


def device_points(spark: SparkSession, source_dir: str, devices=EXAMPLE_DEVICES) -> DataFrame:
    """Fixes of chosen devices (exact strings) with exact epoch seconds."""
    pts = for_devices(read_fixes(spark, source_dir), devices)
    return pts.select(*POINT, epoch_seconds("datetime").alias("epoch_s"), "lon", "lat")


# --- ordered per-device passes -------------------------------------------------------

def point_time_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed seconds since each fix's predecessor in index order."""
    pts = read_fixes(spark, source_dir).where(F.col("device_id").isNotNull()).select(*POINT, "lon", "lat")
    return segmentation.with_time_gap(pts).where(F.col("indx").isNotNull()).select(*POINT, "gap_s")


def point_step_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geodesic metres from each fix's predecessor in index order."""
    pts = read_fixes(spark, source_dir).where(F.col("device_id").isNotNull()).select(*POINT, "lon", "lat")
    return segmentation.with_step_distance(pts).where(F.col("indx").isNotNull()).select(*POINT, "dist_m")


def trip_start_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """1 on each fix that starts a trip, else 0."""
    pts = read_fixes(spark, source_dir).where(F.col("device_id").isNotNull()).select(*POINT, "lon", "lat")
    return segmentation.flag_trip_starts(pts).where(F.col("indx").isNotNull()).select(*POINT, "flag")


def segment_trips(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Label every fix with its trip and append the widened rows to the segmented table.

    Each run hashes its own salt into trip ids, so runs appended to one table never
    share an id. ``table`` names the table to append to; without it a new one is made.
    """
    table = table or f"{job_database(spark, 'segment')}.segmented_fixes"
    labelled = _segmented(spark, source_dir, salt=uuid.uuid4().hex)
    return sinks.append_table(labelled, table)


def append_fix_batches(spark: SparkSession, deliveries: Iterable[DataFrame], table: str) -> DataFrame:
    """Label each delivery of fixes on its own and append it to ``table``, made if it is absent.

    Trip numbers start afresh in each delivery; trip ids hash a salt of their own, so none is used twice.
    Rows stored before stay as they are.
    """
    for fixes in deliveries:
        sinks.append_table(segmentation.segment_trips(fixes, salt=uuid.uuid4().hex), table)
    return spark.table(table)


def attach_trip_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store trip labels and trip ids apart from the fixes, then join both back to them."""
    base = job_dir(spark, "labels")
    segmented = _segmented(spark, source_dir)
    segmented.select(*POINT, "group_id").distinct().write.parquet(f"{base}/labels")
    segmentation.trip_keys(segmented).write.parquet(f"{base}/keys")
    labels, keys = (spark.read.parquet(f"{base}/{name}") for name in ("labels", "keys"))
    fixes = read_fixes(spark, source_dir)
    found = segmentation.attach_trip_ids(segmentation.attach_groups(fixes, labels), keys)
    return found.select(*fixes.columns, "group_id", "ident")


def segment_trips_by_distance(spark: SparkSession, source_dir: str, max_jump_m: float = 300) -> DataFrame:
    """Trip numbers that also split after a geodesic jump over ``max_jump_m`` metres."""
    seg = _segmented(spark, source_dir, max_jump_m=max_jump_m)
    return seg.select(*POINT, "group_id")


def trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trip keys of the segmented fixes with their trip ids."""
    return segmentation.trip_keys(_segmented(spark, source_dir))


def dedupe_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fix per (device_id, datetime): the lowest index."""
    return trips.dedupe_fixes(read_fixes(spark, source_dir))


def session_window_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-device sessions by time alone (new session after more than 300 s)."""
    return sessions.session_window_trips(read_fixes(spark, source_dir))


def trip_count_by_gap_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and fixes kept in them for gap limits of 60, 120, 300, 600 and 1800 s."""
    return segmentation.trip_counts_by_gap_limit(read_fixes(spark, source_dir))


# --- trips ---------------------------------------------------------------------------

def trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip spans, point counts and index bounds in device and trip order."""
    return trips.trip_summary(_segmented(spark, source_dir, keep_time_chunk=True))


def build_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the typed trips table, check its key, and replace the stored table."""
    db = job_database(spark, "trips")
    return sinks.replace_checked(_trips(spark, source_dir), f"{db}.trips", schemas.TRIP_KEY)


def device_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per device without segmentation; replaces the stored trips table."""
    db = job_database(spark, "device_lines")
    return sinks.replace_checked(trips.device_lines(read_fixes(spark, source_dir)), f"{db}.trips", ["device_id"])


def trip_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of per-device line rows that a keyed trips table would reject."""
    rows = trips.device_line_rows(read_fixes(spark, source_dir), keep_null_device=True)
    return trips.key_violations(rows)


def invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of trips whose line is not valid."""
    return trips.invalid_trips(_trips(spark, source_dir))


def trip_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per vertex of every trip line."""
    return trips.trip_vertices(_trips(spark, source_dir))


def trip_lengths_with_z(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ground length and length counting the point index as height, per trip."""
    return trips.trip_lengths_with_z(_trips(spark, source_dir))


def _trips_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips stored with their bounding boxes, near ones together."""
    return sinks.cluster_by_bbox(_trips(spark, source_dir), job_dir(spark, "trips_by_bbox"))


def cluster_trips_by_bbox(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store trips with bounding boxes, clustered by location; return the box columns."""
    stored = _trips_by_place(spark, source_dir)
    return stored.select(*schemas.TRIP_KEY, "trip_id", "min_x", "min_y", "max_x", "max_y")


def trips_in_bbox(spark: SparkSession, source_dir: str, box=EXAMPLE_BOX) -> DataFrame:
    """Stored trips whose bounding box overlaps ``box`` (min lon, min lat, max lon, max lat)."""
    return trips.trips_in_bbox(_trips_by_place(spark, source_dir), *box)


def trip_travel_in_area(spark: SparkSession, source_dir: str, box=EXAMPLE_BOX) -> DataFrame:
    """How far and how long each stored trip travelled inside ``box``."""
    return trips.travel_in_area(_trips_by_place(spark, source_dir), box)


def trip_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin, destination and direct geodesic distance of each trip."""
    return trips.trip_endpoints(_trips(spark, source_dir))


def trip_od_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips between origin and destination cells of 0.01 degree."""
    return trips.trip_od_counts(trips.trip_endpoints(_trips(spark, source_dir)))


def trip_speeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration and mean speed of each trip."""
    return trips.trip_speeds(_trips(spark, source_dir))


def device_daily_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, length and duration per device and start day."""
    return trips.device_daily_distance(_trips(spark, source_dir))


def device_trip_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-device trip profile."""
    return trips.device_trip_stats(_trips(spark, source_dir))


def longest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 longest trips."""
    return trips.longest_trips(_trips(spark, source_dir))


def trip_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pauses between consecutive trips of each device, with place, length and drift."""
    return trips.trip_stops(_trips(spark, source_dir))


# --- positions and places ------------------------------------------------------------

def drop_position_glitches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fix per device and time whose position can be trusted; the others are quarantined.

    Writes the removed fixes to a table ``glitches_quarantine`` with the reason.
    """
    tagged = positions.tag_position_faults(positions.timed_fixes(read_fixes(spark, source_dir))).checkpoint()
    db = job_database(spark, "glitches")
    (tagged.where(F.col("fault").isNotNull()).withColumnRenamed("fault", "reason")
     .write.format("parquet").saveAsTable(f"{db}.glitches_quarantine"))
    return tagged.where(F.col("fault").isNull()).drop("fault")


def trip_stop_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places where a device stays within 50 m for over 5 minutes."""
    return positions.stop_points(positions.timed_fixes(read_fixes(spark, source_dir)))


def cell_speed_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed of moving devices per cell of 0.01 degree and hour of the day."""
    fixes = positions.timed_fixes(read_fixes(spark, source_dir).select(*POINT, "lon", "lat")).checkpoint()
    trusted = positions.tag_position_faults(fixes).where(F.col("fault").isNull())
    return positions.cell_speeds(trusted, positions.stop_points(fixes))


def trip_map_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip as a light line on the cameras' map grid, within 10 m of its fixes."""
    return trips.map_lines(_trips(spark, source_dir), 10)


# --- reports -------------------------------------------------------------------------

def device_daily_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device and day: first and last fix, active hours, shares without position or late."""
    return quality.device_daily_coverage(read_fixes(spark, source_dir))


def duplicate_fix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_fix_report(read_fixes(spark, source_dir))


def late_fix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_fix_report(read_fixes(spark, source_dir))


def hourly_fix_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.hourly_fix_counts(read_fixes(spark, source_dir))


def approx_hourly_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct devices per hour (HyperLogLog++)."""
    fx = read_fixes(spark, source_dir).where(F.col("datetime").isNotNull() & F.col("device_id").isNotNull())
    hourly = fx.select(F.date_trunc("hour", "datetime").alias("hour"), "device_id")
    return approx.approx_distinct_per(hourly, ["hour"], "device_id", "n_devices_est")


def approx_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of positive gaps between fixes."""
    gaps = point_time_gaps(spark, source_dir).where(F.col("gap_s") > 0).select(F.col("gap_s").cast("double"))
    return approx.approx_quantiles(gaps, "gap_s", "gap_s")


def approx_trip_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of trip length."""
    lengths = _trips(spark, source_dir).select("length")  # the estimate skips NULLs
    return approx.approx_quantiles(lengths, "length", "length_m")


def approx_top_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices sending the largest shares of fixes, with their counts."""
    fx = read_fixes(spark, source_dir).where(F.col("device_id").isNotNull()).select("device_id")
    return approx.heavy_hitters(fx, "device_id")
