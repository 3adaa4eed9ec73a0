"""Homography fitting, inversion and projection; orthophoto placement."""

import numpy as np
from pyspark.sql import functions as F

from trailkit.functions.homography import fit_homography
from trailkit.operators.camera import (
    calibration_residuals, fit_homographies, georeference, inverse_models, ortho_to_world,
    project_shapes, projection_roundtrip_error,
)

# Known model of an invented camera: world offsets (dx, dy) from (5e5, 63e5) to pixels.
def _pix(dx, dy, cam=0):
    return ((10 * dx - 250 * dy + 1800 + 10 * cam) / (0.2 * dx + 1), (55 * dx + 2 * dy + 800) / (0.2 * dx + 1))


def _pairs(spark, pts, cam=0):
    rows = [(cam, i + 1, *_pix(dx, dy, cam), 5e5 + dx, 63e5 + dy) for i, (dx, dy) in enumerate(pts)]
    return spark.createDataFrame(rows, "camera_id bigint, point_id int, px double, py double, easting double, northing double")


def test_four_points_recover_known_model():
    w = np.array([[5e5, 63e5], [5e5, 63e5 + 3], [5e5 + 20, 63e5], [5e5 + 20, 63e5 + 3]])
    p = np.array([_pix(0, 0), _pix(0, 3), _pix(20, 0), _pix(20, 3)])
    assert np.allclose(p, [[1800, 800], [1050, 806], [400, 380], [250, 381.2]])
    fit = fit_homography(w, p)
    H = np.array(fit["h"]).reshape(3, 3)
    q = H @ [5e5 + 5, 63e5 + 1, 1]
    assert fit["status"] == "ok" and np.allclose(q[:2] / q[2], [800, 538.5], atol=1e-4)


def test_refinement_reaches_the_least_squares_optimum():
    rng = np.random.default_rng(3)
    d = np.c_[rng.uniform(0, 85, 15), rng.uniform(0, 3, 15)]
    w = np.c_[5e5 + d[:, 0], 63e5 + d[:, 1]]
    p = np.array([_pix(*x) for x in d]) + rng.normal(0, 2, (15, 2))
    p[4] += [250, -90]  # a gross outlier among the marks
    fit = fit_homography(w, p)
    H, rmse = np.array(fit["h"]).reshape(3, 3), fit["rmse_px"]

    def cost(Hm):
        q = np.c_[w, np.ones(len(w))] @ Hm.T
        return np.sqrt((((q[:, :2] / q[:, 2:]) - p) ** 2).sum(axis=1).mean())

    assert abs(cost(H) - rmse) < 1e-6 * max(1, rmse)
    # No small perturbation of the 8 free entries does better: a local optimum.
    for k in range(8):
        for s in (1e-7, -1e-7):
            Hp = H.copy().ravel()
            Hp[k] *= 1 + s
            assert cost(Hp.reshape(3, 3)) >= rmse * (1 - 1e-9)


def test_status_for_bad_inputs():
    w = np.array([[5e5 + x, 63e5 + 0.5 * x] for x in range(6)], dtype=float)
    p = np.array([_pix(x, 0.5 * x) for x in range(6)])
    assert fit_homography(w[:3], p[:3])["status"] == "too_few_points"
    assert fit_homography(w, p)["status"] == "degenerate"


def test_spark_fit_inverse_and_projection(spark):
    pts = [(0, 0), (0, 3), (20, 0), (20, 3), (40, 1), (85, 2.5), (60, 0.5)]
    pairs = _pairs(spark, pts).unionByName(_pairs(spark, pts[:3], cam=1))
    models = fit_homographies(pairs)
    st = {r.camera_id: (r.status, r.n_points) for r in models.collect()}
    assert st == {0: ("ok", 7), 1: ("too_few_points", 3)}
    rt = projection_roundtrip_error(pairs, models).collect()
    assert len(rt) == 1 and rt[0].max_err_m < 1e-6
    res = calibration_residuals(pairs, models).collect()
    assert len(res) == 7 and max(r.err_px for r in res) < 1e-6
    dets = spark.createDataFrame(
        [(1, 0, None, None, 800.0, 538.5), (2, 1, None, None, 800.0, 538.5), (3, 0, None, None, None, 1.0),
         (4, 7, None, None, 1.0, 1.0)],
        "detection_id bigint, camera_id bigint, frame_ts timestamp_ntz, track_id bigint, px double, py double")
    geo = {r.detection_id: r for r in georeference(dets, models).collect()}
    assert abs(geo[1].easting - (5e5 + 5)) < 1e-6 and abs(geo[1].northing - (63e5 + 1)) < 1e-6
    assert geo[2].easting is None and geo[3].easting is None and geo[4].northing is None


def test_horizon_gives_null(spark):
    h = [1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0.0, -5.0]
    models = spark.createDataFrame([(0, 4, "ok", h, 0.0, [0.0, 0.0], h, None)],
                                   "camera_id bigint, n_points int, status string, h array<double>, rmse_px double, "
                                   "origin array<double>, h_local array<double>, hinv_local array<double>")
    pts = spark.createDataFrame([(0, 5.0, 1.0), (0, 4.0, 1.0)], "camera_id bigint, easting double, northing double")
    from trailkit.operators.camera import world_to_pixels
    got = sorted(((r.easting, r.pred_px) for r in world_to_pixels(pts, models).collect()), key=lambda t: t[0])
    assert got[1][1] is None and got[0][1] == -4.0


def test_rings_keep_order_and_closure(spark):
    pts = [(0, 0), (0, 3), (20, 0), (20, 3), (40, 1)]
    models = fit_homographies(_pairs(spark, pts))
    ring = [(1800.0, 800.0), (1050.0, 806.0), (400.0, 380.0), (1800.0, 800.0)]
    shapes = spark.createDataFrame(
        [(1, 0, "frame", [{"x": x, "y": y} for x, y in ring]),
         (2, 0, "map", [{"x": 5e5, "y": 63e5}, None, {"x": 5e5 + 20, "y": None}, {"x": 5e5, "y": 63e5}]),
         (3, 9, "frame", [{"x": 1.0, "y": 1.0}]),
         (4, 0, "ortho", [{"x": 1.0, "y": 1.0}])],
        "shape_id bigint, camera_id bigint, space string, ring array<struct<x:double,y:double>>")
    out = {r.shape_id: r for r in project_shapes(shapes, models).collect()}
    assert set(out) == {1, 2, 3}
    r1 = out[1].ring_out
    assert out[1].space_out == "map" and len(r1) == 4 and r1[0] == r1[3]
    assert abs(r1[1].x - 5e5) < 1e-6 and abs(r1[1].y - (63e5 + 3)) < 1e-6
    r2 = out[2].ring_out
    assert out[2].space_out == "frame" and r2[1] is None and r2[2] is None and r2[0] == r2[3]
    assert abs(r2[0].x - 1800) < 1e-6
    assert out[3].ring_out is None


def test_ortho_pixel_centres(spark):
    extents = spark.createDataFrame([(0, 0.0, 0.0, 100.0, 50.0, 100, 50)],
                                    "camera_id bigint, xmin double, ymin double, xmax double, ymax double, ortho_width int, ortho_height int")
    shapes = spark.createDataFrame(
        [(1, 0, "ortho", [{"x": 0.0, "y": 0.0}, None, {"x": 99.0, "y": 49.0}]), (2, 5, "ortho", [{"x": 0.0, "y": 0.0}])],
        "shape_id bigint, camera_id bigint, space string, ring array<struct<x:double,y:double>>")
    out = {r.shape_id: r.ring for r in ortho_to_world(shapes, extents).collect()}
    assert (out[1][0].x, out[1][0].y) == (0.5, 49.5) and out[1][1] is None
    assert (out[1][2].x, out[1][2].y) == (99.5, 0.5)
    assert out[2] is None


def test_three_of_four_marks_on_one_line_still_fit():
    world = np.array([[0, 0], [10, 0], [20, 0], [5, 10.0]]) + [500_000, 6_200_000]
    pix = np.array([[100, 100], [200, 100], [300, 100], [150, 300.0]])
    fit = fit_homography(world, pix)
    assert fit["status"] == "ok" and fit["rmse_px"] < 1e-9
