"""Explicit schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per received GNSS position fix.
FIXES = StructType([
    StructField("indx", LongType()),
    StructField("device_id", StringType()),
    StructField("datetime", TimestampNTZType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("alt_m", DoubleType()),
    StructField("speed_kmh", DoubleType()),
    StructField("heading_deg", DoubleType()),
    StructField("hdop", DoubleType()),
    StructField("sats", IntegerType()),
    StructField("fix_type", StringType()),
    StructField("recv_time", TimestampNTZType()),
])
FIX_COLUMNS = [f.name for f in FIXES.fields]

# A 4-D trajectory vertex: X longitude, Y latitude, Z point index, M epoch seconds.
VERTEX = StructType([
    StructField("x", DoubleType()),
    StructField("y", DoubleType()),
    StructField("z", DoubleType()),
    StructField("m", DoubleType()),
])
LINE = ArrayType(VERTEX)

# One row per trip, keyed by (device_id, group_id). The line is WGS84 (SRID 4326).
TRIPS = StructType([
    StructField("device_id", StringType()),
    StructField("group_id", LongType()),
    StructField("trip_id", StringType()),
    StructField("start_date", TimestampNTZType()),
    StructField("end_date", TimestampNTZType()),
    StructField("geom", LINE, metadata={"srid": 4326}),
    StructField("length", DoubleType()),
    StructField("min_point_id", LongType()),
    StructField("max_point_id", LongType()),
])
TRIP_COLUMNS = [f.name for f in TRIPS.fields]
TRIP_KEY = ["device_id", "group_id"]
MAX_DEVICE_ID_CHARS = 255

# A planar 2-D ring (pixels or metres).
POINT2 = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RING = ArrayType(POINT2)

DETECTIONS = StructType([
    StructField("detection_id", LongType()),
    StructField("camera_id", LongType()),
    StructField("frame_ts", TimestampNTZType()),
    StructField("frame_no", LongType()),
    StructField("track_id", LongType()),
    StructField("object_class", StringType()),
    StructField("confidence", DoubleType()),
    StructField("px", DoubleType()),
    StructField("py", DoubleType()),
    StructField("bbox_w", DoubleType()),
    StructField("bbox_h", DoubleType()),
])
DETECTION_COLUMNS = [f.name for f in DETECTIONS.fields]

PROBE_FIXES = StructType([
    StructField("fix_id", LongType()),
    StructField("device_id", StringType()),
    StructField("datetime", TimestampNTZType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("hdop", DoubleType()),
])

CAMERAS = StructType([
    StructField("camera_id", LongType()),
    StructField("site_code", StringType()),
    StructField("frame_width", IntegerType()),
    StructField("frame_height", IntegerType()),
    StructField("ortho_width", IntegerType()),
    StructField("ortho_height", IntegerType()),
    StructField("extent_json", StringType()),
    StructField("installed_at", TimestampNTZType()),
    StructField("retired_at", TimestampNTZType()),
])

CALIB_LINES = StructType([
    StructField("camera_id", LongType()),
    StructField("side", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

SHAPES = StructType([
    StructField("shape_id", LongType()),
    StructField("camera_id", LongType()),
    StructField("space", StringType()),
    StructField("label", StringType()),
    StructField("ring", RING),
    StructField("drawn_at", TimestampNTZType()),
])

# Per-camera homography model: h maps (easting, northing, 1) to pixels, row-major 3x3.
MODELS = StructType([
    StructField("camera_id", LongType()),
    StructField("n_points", IntegerType()),
    StructField("status", StringType()),
    StructField("h", ArrayType(DoubleType())),
    StructField("rmse_px", DoubleType()),
])
MODEL_COLUMNS = [f.name for f in MODELS.fields]
# Models also carry a local frame (relative to the control points' centroid) for
# well-conditioned projections: h_local and its inverse hinv_local.
MODELS_LOCAL = StructType(MODELS.fields + [
    StructField("origin", ArrayType(DoubleType())),
    StructField("h_local", ArrayType(DoubleType())),
    StructField("hinv_local", ArrayType(DoubleType())),
])

EXTENT = StructType([
    StructField("xmin", DoubleType()),
    StructField("ymin", DoubleType()),
    StructField("xmax", DoubleType()),
    StructField("ymax", DoubleType()),
])

BOOLEAN = BooleanType()
