"""Camera jobs: calibration from control-point files, georeferencing and detection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.operators import approx, camera, encounters, tracks
from trailkit.sources.calib import read_control_points as parse_control_points
from trailkit.sources.calib import read_extents
from trailkit.sources.tables import job_database, read_table


def _calib(spark, source_dir):
    return read_table(spark, source_dir, "calib_lines", schemas.CALIB_LINES)


def _cameras(spark, source_dir):
    return read_table(spark, source_dir, "cameras", schemas.CAMERAS)


def _detections(spark, source_dir):
    return read_table(spark, source_dir, "detections", schemas.DETECTIONS)


def _shapes(spark, source_dir):
    return read_table(spark, source_dir, "shapes", schemas.SHAPES)


def _pairs(spark, source_dir) -> DataFrame:
    return parse_control_points(_calib(spark, source_dir))[0]


def _models(spark, source_dir) -> DataFrame:
    return camera.fit_homographies(_pairs(spark, source_dir))


def read_control_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paired control points of cameras with usable files; broken cameras are quarantined."""
    db = job_database(spark, "control_points")
    pairs, rejected = parse_control_points(_calib(spark, source_dir))
    rejected.write.format("parquet").saveAsTable(f"{db}.control_points_quarantine")
    pairs.write.format("parquet").saveAsTable(f"{db}.control_points")
    return spark.table(f"{db}.control_points")


def read_camera_extents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orthophoto extents of cameras with valid extent text; the rest are quarantined."""
    db = job_database(spark, "extents")
    extents, rejected = read_extents(_cameras(spark, source_dir))
    rejected.write.format("parquet").saveAsTable(f"{db}.extents_quarantine")
    extents.write.format("parquet").saveAsTable(f"{db}.extents")
    return spark.table(f"{db}.extents")


def fit_homographies(spark: SparkSession, source_dir: str) -> DataFrame:
    """World-to-pixel model of every camera with usable control points."""
    return _models(spark, source_dir).select(*schemas.MODEL_COLUMNS)


def camera_inverse_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibrated cameras with the model and its inverse."""
    return camera.inverse_models(_models(spark, source_dir))


def georeference_detections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map position of every detection row."""
    return camera.georeference(_detections(spark, source_dir), _models(spark, source_dir))


def project_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frame rings to the map and map rings to the frame."""
    return camera.project_shapes(_shapes(spark, source_dir), _models(spark, source_dir))


def ortho_to_world(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orthophoto rings placed on the map."""
    extents, _ = read_extents(_cameras(spark, source_dir))
    return camera.ortho_to_world(_shapes(spark, source_dir), extents)


def calibration_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted pixel and error of every control pair of calibrated cameras."""
    return camera.calibration_residuals(_pairs(spark, source_dir), _models(spark, source_dir))


def projection_roundtrip_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest world -> pixel -> world error per calibrated camera."""
    return camera.projection_roundtrip_error(_pairs(spark, source_dir), _models(spark, source_dir))


def validate_detections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store distinct tidy good detections and quarantine bad rows; return the good ones."""
    db = job_database(spark, "detections")
    good, bad = camera.validate_detections(_detections(spark, source_dir), _cameras(spark, source_dir))
    bad.write.format("parquet").saveAsTable(f"{db}.detections_quarantine")
    good.write.format("parquet").saveAsTable(f"{db}.detections")
    return spark.table(f"{db}.detections")


def detection_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map tracks of tracked objects."""
    geo = camera.georeference(_detections(spark, source_dir), _models(spark, source_dir))
    return camera.detection_tracks(geo)


def _located(spark: SparkSession, source_dir: str, table: str = "detections") -> DataFrame:
    """The good detections of tracked objects, with their map positions where the camera has a model."""
    good, _ = camera.validate_detections(read_table(spark, source_dir, table, schemas.DETECTIONS), _cameras(spark, source_dir))
    return camera.pixels_to_world(good.where(F.col("track_id").isNotNull()), _models(spark, source_dir))


def camera_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 85th percentile speed of tracked objects per camera and hour."""
    return tracks.speed_profile(_located(spark, source_dir))


def zone_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each tracked object was inside each zone drawn for its camera."""
    extents, _ = read_extents(_cameras(spark, source_dir))
    return tracks.zone_visits(_located(spark, source_dir), tracks.camera_zones(_shapes(spark, source_dir), extents))


def zone_turning_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Road users per hour, class, first and last zone."""
    return tracks.turning_counts(zone_visits(spark, source_dir))


def track_logger_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which logger car does each track of the busy recordings show?"""
    fixes = read_table(spark, source_dir, "probe_fixes", schemas.PROBE_FIXES)
    return encounters.logger_matches(_located(spark, source_dir, "peak_detections"), fixes)


def track_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near misses: tracked objects whose paths cross within 5 seconds of each other."""
    return encounters.conflicts(_located(spark, source_dir, "peak_detections"))


def control_point_crossval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where a model fitted without it puts each control point, and how far that is from its mark."""
    return camera.cross_validate(_pairs(spark, source_dir))


def camera_hourly_detections(spark: SparkSession, source_dir: str) -> DataFrame:
    return camera.camera_hourly_detections(_detections(spark, source_dir))


def camera_health_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usability summary of every camera."""
    cams = _cameras(spark, source_dir)
    extents, _ = read_extents(cams)
    pairs = _pairs(spark, source_dir)
    return camera.camera_health(cams, extents, pairs, camera.fit_homographies(pairs).select(*schemas.MODEL_COLUMNS),
                                _detections(spark, source_dir))


def approx_camera_distinct_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct tracked objects per camera and day."""
    det = _detections(spark, source_dir).where(F.col("frame_ts").isNotNull() & F.col("track_id").isNotNull())
    daily = det.select("camera_id", F.to_date("frame_ts").alias("day"), "track_id")
    return approx.approx_distinct_per(daily, ["camera_id", "day"], "track_id", "n_tracks_est")
