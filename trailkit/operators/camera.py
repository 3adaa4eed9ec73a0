"""Camera calibration and georeferencing.

Models are fitted once per camera (a few dozen control pairs each) in a grouped pandas
function; everything applied to detections, shapes and control points afterwards is
column arithmetic joined to the per-camera model table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit import schemas
from trailkit.functions.homography import (
    STATUS_OK,
    adjugate,
    apply_homography,
    apply_local,
    fit_homography,
    project_point,
)
from trailkit.operators.common import join_dimension
from trailkit.operators.sequence import with_previous
from trailkit.functions.timefn import seconds_between

CAM = "camera_id"
# Fewest control pairs for which leaving one out says anything: four always fit.
CROSSVAL_MIN_POINTS = 5


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("point_id")
    fit = fit_homography(pdf[["easting", "northing"]].to_numpy(), pdf[["px", "py"]].to_numpy())
    return pd.DataFrame({
        CAM: [int(pdf[CAM].iloc[0])], "n_points": [len(pdf)], "status": [fit["status"]],
        **{k: [fit.get(k)] for k in ("h", "rmse_px", "origin", "h_local", "hinv_local")},
    })


def fit_homographies(pairs: DataFrame) -> DataFrame:
    """Least-squares world-to-pixel homography of every camera in ``pairs``.

    ``status`` is ``too_few_points`` below four pairs, ``degenerate`` when the world or
    pixel points lie on one line, else ``ok``; ``h`` and ``rmse_px`` are NULL unless ok.
    Every pair is used: there is no outlier rejection. Besides the published columns,
    each model carries ``origin``, ``h_local`` and ``hinv_local``, the same model relative
    to its control points' centroid, which projections use for full precision.
    """
    return pairs.select(CAM, "point_id", "px", "py", "easting", "northing").groupBy(CAM).applyInPandas(
        _fit_group, schemas.MODELS_LOCAL
    )


def inverse_models(models: DataFrame) -> DataFrame:
    """Calibrated cameras with ``hinv``, a non-zero multiple of the inverse of ``h``."""
    return models.where(F.col("status") == STATUS_OK).select(CAM, "h", adjugate("h").alias("hinv"))


def pixels_to_world(points: DataFrame, models: DataFrame, x: str = "px", y: str = "py") -> DataFrame:
    """Add ``easting``, ``northing``: the world point that ``h`` maps to (x, y).

    Points of cameras without an ``ok`` model, with a NULL coordinate, or on the horizon
    get NULL. The model table is joined as a dimension (broadcast when provably small).
    """
    inv = models.where(F.col("status") == STATUS_OK).select(CAM, "hinv_local", "origin")
    joined = join_dimension(points, inv, CAM, "left")
    e, n = apply_local("hinv_local", None, F.col("origin"), x, y)
    return joined.withColumns({"easting": e, "northing": n}).drop("hinv_local", "origin")


def world_to_pixels(points: DataFrame, models: DataFrame, x: str = "easting", y: str = "northing") -> DataFrame:
    """Add ``pred_px``, ``pred_py``: ``h`` applied to (x, y); NULL as in :func:`pixels_to_world`."""
    ok = models.where(F.col("status") == STATUS_OK).select(CAM, "h_local", "origin")
    joined = join_dimension(points, ok, CAM, "left")
    u, v = apply_local("h_local", F.col("origin"), None, x, y)
    return joined.withColumns({"pred_px": u, "pred_py": v}).drop("h_local", "origin")


def georeference(detections: DataFrame, models: DataFrame) -> DataFrame:
    """Map coordinates of every detection row (copies included)."""
    out = pixels_to_world(detections.select("detection_id", CAM, "frame_ts", "track_id", "px", "py"), models)
    return out.select("detection_id", CAM, "frame_ts", "track_id", "easting", "northing")


def _ring_through(matrix: Column, origin_in: Column | None, origin_out: Column | None) -> Column:
    return F.when(matrix.isNotNull(), F.transform(
        "ring", lambda v: project_point(matrix, v, origin_in, origin_out)))


def project_shapes(shapes: DataFrame, models: DataFrame) -> DataFrame:
    """Carry 'frame' rings to the map (through the inverse) and 'map' rings to pixels.

    Vertex order and count are kept, so closed rings stay closed. A NULL vertex or
    coordinate, or a vertex on the horizon, gives a NULL vertex; a camera without an
    ``ok`` model gives a NULL ring.
    """
    ok = models.where(F.col("status") == STATUS_OK).select(CAM, "h_local", "hinv_local", "origin")
    src = shapes.where(F.col("space").isin("frame", "map")).select("shape_id", CAM, "space", "ring")
    joined = join_dimension(src, ok, CAM, "left")
    to_map = F.col("space") == "frame"
    origin = F.col("origin")
    return joined.select(
        "shape_id", CAM,
        F.when(to_map, "map").otherwise("frame").alias("space_out"),
        F.when(to_map, _ring_through(F.col("hinv_local"), None, origin))
        .otherwise(_ring_through(F.col("h_local"), origin, None)).cast(schemas.RING)
        .alias("ring_out"),
    )


def ortho_to_world(shapes: DataFrame, extents: DataFrame) -> DataFrame:
    """Place rings drawn on orthophotos onto the map from each camera's extent.

    Image row 0 is at ``ymax`` and the extent bounds the outer pixel edges:
    x = xmin + (col + 0.5)(xmax - xmin)/width, y = ymax - (row + 0.5)(ymax - ymin)/height.
    """
    src = shapes.where(F.col("space") == "ortho").select("shape_id", CAM, "ring")
    joined = join_dimension(src, extents, CAM, "left")
    sx = (F.col("xmax") - F.col("xmin")) / F.col("ortho_width")
    sy = (F.col("ymax") - F.col("ymin")) / F.col("ortho_height")

    def place(v: Column) -> Column:
        x = F.col("xmin") + (v["x"] + F.lit(0.5)) * sx
        y = F.col("ymax") - (v["y"] + F.lit(0.5)) * sy
        return F.when(v.isNotNull(), F.struct(x.alias("x"), y.alias("y")))  # a NULL coordinate stays alone

    ring = F.when(F.col("xmin").isNotNull(), F.transform("ring", place))
    return joined.select("shape_id", CAM, ring.cast(schemas.RING).alias("ring"))


def calibration_residuals(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Where each calibrated camera's model puts every control world point, and the error."""
    ok = models.where(F.col("status") == STATUS_OK).select(CAM)
    pred = world_to_pixels(pairs.join(ok, CAM, "left_semi"), models)
    err = F.sqrt((F.col("pred_px") - F.col("px")) ** 2 + (F.col("pred_py") - F.col("py")) ** 2)
    return pred.select(CAM, "point_id", "pred_px", "pred_py", err.alias("err_px"))


def _predict_left_out(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("point_id")
    world, pix = pdf[["easting", "northing"]].to_numpy(), pdf[["px", "py"]].to_numpy()
    found = np.full((len(pdf), 2), np.nan)
    if len(pdf) >= CROSSVAL_MIN_POINTS and fit_homography(world, pix)["status"] == STATUS_OK:
        for i in range(len(pdf)):
            others = np.arange(len(pdf)) != i
            fit = fit_homography(world[others], pix[others])
            if fit["status"] == STATUS_OK:
                u, v, w = np.reshape(fit["h_local"], (3, 3)) @ [*(world[i] - fit["origin"]), 1]
                found[i] = (u / w, v / w) if w else np.nan
    else:
        pdf, pix, found = pdf[:0], pix[:0], found[:0]
    out = pdf[[CAM, "point_id"]].assign(pred_px=found[:, 0], pred_py=found[:, 1], err_px=np.hypot(*(found - pix).T))
    return out.astype(object).where(out.notna(), None)


def cross_validate(pairs: DataFrame) -> DataFrame:
    """Predict each control point from a model fitted to all other points of its camera.

    For cameras that can be calibrated and have at least five pairs. Returns the predicted pixel and its
    distance ``err_px`` from the mark, which is large for a misplaced mark even where the full model bends
    towards it. All three are NULL if the other points do not determine a model.
    """
    return pairs.select(CAM, "point_id", "px", "py", "easting", "northing").groupBy(CAM).applyInPandas(
        _predict_left_out, f"{CAM} long, point_id int, pred_px double, pred_py double, err_px double")


def projection_roundtrip_error(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Per calibrated camera, the largest metre error of world -> pixel -> world."""
    inv = inverse_models(models)
    joined = join_dimension(pairs.select(CAM, "easting", "northing"), inv, CAM, "inner")
    u, v = apply_homography("h", "easting", "northing")
    e2, n2 = apply_homography("hinv", u, v)
    err = F.sqrt((e2 - F.col("easting")) ** 2 + (n2 - F.col("northing")) ** 2)
    return joined.groupBy(CAM).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"), F.max(err).alias("max_err_m"))


def clean_class(c: Column | str) -> Column:
    """Object class without surrounding white space, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def outside_frame() -> Column:
    """Pixel position outside [0, width) x [0, height) of the joined camera frame."""
    return ((F.col("px") < 0) | ~(F.col("px") < F.col("frame_width"))
            | (F.col("py") < 0) | ~(F.col("py") < F.col("frame_height")))


def validate_detections(detections: DataFrame, cameras: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split detections into distinct tidy good rows and bad rows with a reason.

    A row is bad if its time or pixel position is NULL, its camera is unknown, its
    position lies outside the camera frame, or its confidence is outside [0, 1].
    """
    cams = cameras.select(CAM, "frame_width", "frame_height", F.lit(True).alias("_known"))
    joined = join_dimension(detections, cams, CAM, "left")
    conf = F.col("confidence")
    reason = (
        F.when(F.col("frame_ts").isNull() | F.col("px").isNull() | F.col("py").isNull(), "missing_value")
        .when(F.col("_known").isNull(), "unknown_camera")
        .when(outside_frame(), "outside_frame")
        .when(conf.isNotNull() & ~((conf >= 0) & (conf <= 1)), "bad_confidence")
    )
    tagged = joined.withColumn("reason", reason)
    good = (tagged.where(F.col("reason").isNull())
            .withColumn("object_class", clean_class("object_class"))
            .select(*schemas.DETECTION_COLUMNS).distinct())
    bad = tagged.where(F.col("reason").isNotNull()).select(*schemas.DETECTION_COLUMNS, "reason")
    return good, bad


def camera_hourly_detections(detections: DataFrame) -> DataFrame:
    """Detections and tracked objects per camera, hour and tidy object class."""
    return (
        detections.where(F.col("frame_ts").isNotNull())
        .select(CAM, F.date_trunc("hour", "frame_ts").alias("hour"),
                clean_class("object_class").alias("object_class"), "detection_id", "track_id")
        .groupBy(CAM, "hour", "object_class")
        .agg(F.count_distinct("detection_id").alias("n_detections"),
             F.count_distinct("track_id").alias("n_tracks"))
    )


def detection_tracks(georeferenced: DataFrame) -> DataFrame:
    """Map track of each tracked object: points, time span, length and mean speed.

    Consecutive positions are taken per (camera_id, track_id) in (frame_ts, detection_id)
    order with the skew-safe ordered scan; copies of a detection count once.
    """
    rows = georeferenced.where(
        F.col("track_id").isNotNull() & F.col("frame_ts").isNotNull()
        & F.col("easting").isNotNull() & F.col("northing").isNotNull()
    ).select("detection_id", CAM, "track_id", "frame_ts", "easting", "northing").distinct()
    prev = with_previous(rows, [CAM, "track_id"], ["frame_ts", "detection_id"], ["easting", "northing"])
    step = F.sqrt((F.col("easting") - F.col("prev_easting")) ** 2 + (F.col("northing") - F.col("prev_northing")) ** 2)
    agg = prev.groupBy(CAM, "track_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("frame_ts").alias("start_ts"),
        F.max("frame_ts").alias("end_ts"),
        F.coalesce(F.sum(step), F.lit(0.0)).alias("length_m"),
    ).where(F.col("n_points") >= 2)
    secs = seconds_between("start_ts", "end_ts").cast("double")
    return agg.withColumn("mean_speed_mps", F.when(secs != 0, F.col("length_m") / secs))


def camera_health(cameras: DataFrame, extents: DataFrame, pairs: DataFrame, models: DataFrame,
                  detections: DataFrame) -> DataFrame:
    """One row per camera: extent and file state, calibration result, detection counts."""
    cams = cameras.select(CAM, "frame_width", "frame_height")
    dets = join_dimension(detections.select("detection_id", CAM, "px", "py"), cams, CAM, "inner")
    outside = F.col("px").isNotNull() & F.col("py").isNotNull() & outside_frame()
    counts = dets.groupBy(CAM).agg(
        F.count_distinct("detection_id").alias("n_detections"),
        F.count_distinct(F.when(outside, F.col("detection_id"))).alias("n_outside"),
    )
    files = pairs.select(CAM).distinct().withColumn("files_ok", F.lit(True))
    ext = extents.select(CAM).withColumn("extent_ok", F.lit(True))
    fit = models.select(CAM, "status", "rmse_px")
    out = (cameras.select(CAM)
           .join(ext, CAM, "left").join(files, CAM, "left").join(fit, CAM, "left").join(counts, CAM, "left"))
    files_ok = F.coalesce("files_ok", F.lit(False))
    return out.select(
        CAM,
        F.coalesce("extent_ok", F.lit(False)).alias("extent_ok"),
        files_ok.alias("files_ok"),
        F.when(files_ok, F.col("status")).alias("status"),
        F.when(files_ok, F.col("rmse_px")).alias("rmse_px"),
        F.coalesce("n_detections", F.lit(0)).cast("bigint").alias("n_detections"),
        F.coalesce("n_outside", F.lit(0)).cast("bigint").alias("n_outside"),
    )
